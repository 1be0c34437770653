"""Synthetic labelled findings for bootstrapping a secret scanner before any real findings have been reviewed.

Real credentials cannot be shipped, so the examples are generated: random values in published credential formats, plus
typical false positives of pattern matching, surrounded by words from the corpus.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    printf,
    regexp_extract,
    replace,
    right,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from epipanel.llm.secret_scan import (
    CONTEXT_CHARS,
    DICTIONARY_WORDS,
    SecretModel,
    build_corpus_dictionary,
    train_secret_model,
)
from epipanel.runtime import materialize

# Common words in code identifiers and config keys, regardless of the corpus language.
PROGRAM_WORDS = (
    "access account api app auth base build cache change class client code config content context create data default"
    " delete env error event example factory field file get handler here host index input insert item key list load"
    " local manager message method model module name node object password path private process public read request"
    " response result secret server service session set settings static string system test text token type update"
    " user util value view write your"
).split()
_NON_SENSITIVE_PATHS = ("", "web", "page.html", "src/app/main.py")
_SETTINGS_PATHS = (".env", "deploy/settings.yml")
_TEST_PATHS = ("tests/test_api.py", "docs/a.md")
_SECRET_NAMES = (
    "password PASSWORD db_passwd secret client_secret aws_secret_access_key token TOKEN api_key apiKey private_key"
).split()
_NON_SECRET_NAMES = (
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "ETag",
    "request_id",
    "uuid",
    "order",
)
_ASSIGNMENT_OPERATORS = (
    "=",
    " = ",
    ": ",
    '="',
    ' = "',
    '": "',
    " = '",
    " => '",
    " := ",
)
_HEX = "0123456789abcdef"
_CAPITALS = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits


def train_bootstrap_model(
    docs: DataFrame, dictionary_words: int = DICTIONARY_WORDS
) -> SecretModel:
    """Train a model on synthetic examples, for a corpus that has no reviewed findings.

    The dictionary holds the ``dictionary_words`` most frequent words in ``docs``. They are embedded in the query plan
    and only measure how much a candidate resembles natural language; missing words never cause one to be skipped.
    """
    words = build_corpus_dictionary(docs, dictionary_words)
    return train_secret_model(
        materialize(generate_synthetic_findings(docs.sparkSession, words)),
        [*words, *PROGRAM_WORDS],
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], size: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``, using ``words`` as context.

    Two labels depend on the path. A random value with no preceding keyword is a secret only in a config file, and a
    word-based password is a secret everywhere except in tests and documentation.
    """
    sampler = _DeterministicSampler(seed)
    prose_words = col("prose")
    code_words = _string_array_literal(PROGRAM_WORDS)
    secret_assignment = concat(
        sampler.one(_string_array_literal(_SECRET_NAMES)),
        sampler.one(_string_array_literal(_ASSIGNMENT_OPERATORS)),
    )
    non_secret_assignment = concat(
        sampler.one(_string_array_literal(_NON_SECRET_NAMES)),
        sampler.one(_string_array_literal((" ", *_ASSIGNMENT_OPERATORS))),
    )
    empty = lit("")

    def maybe(value: Column) -> Column:
        return sampler.one(array(value, empty))

    def randomize_case(value: Column) -> Column:
        return sampler.one(array(value, value, upper(value)))

    def add_prefix(prefixes: Sequence[str], body: Column) -> Column:
        return concat(sampler.one(_string_array_literal(prefixes)), body)

    def sample_phrase(
        choices: Column, min_words: int, max_words: int, separator: str
    ) -> Column:
        return array_join(sampler.several(choices, min_words, max_words), separator)

    jwt = concat_ws(
        ".",
        *(
            add_prefix([prefix], sampler.text(_ALPHANUMERIC, 20, 60))
            for prefix in ("eyJ", "eyJ", "")
        )
    )
    pem_label = sampler.one(
        _string_array_literal(
            (
                "PRIVATE KEY",
                "RSA PRIVATE KEY",
                "OPENSSH PRIVATE KEY",
                "PGP PRIVATE KEY BLOCK",
            )
        )
    )
    headers = sampler.one(
        _string_array_literal(
            (
                "",
                "",
                "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0F1E\n",
                "Version: 2\n",
            )
        )
    )
    key_lines = (
        format_string("-----BEGIN %s-----", pem_label),
        headers,
        sampler.text(_ALPHANUMERIC + "+/", 32, 900),
    )
    private_key = concat_ws(
        "\n", *key_lines, maybe(format_string("-----END %s-----", pem_label))
    )
    private_key = replace(
        private_key, lit("\n"), sampler.one(_string_array_literal(("\n", "\\n")))
    )
    url_user_prefix = format_string(
        "%s://%s:",
        sampler.one(_string_array_literal(("postgres", "redis", "https"))),
        maybe(sampler.one(code_words)),
    )
    cli_flag = sampler.one(
        _string_array_literal(
            ("--password ", "--token ", "--api-key ", '--client-secret "')
        )
    )
    secret_context = sampler.one(
        array(secret_assignment, secret_assignment, cli_flag, url_user_prefix)
    )
    word_password = concat(
        initcap(sampler.one(prose_words)),
        maybe(sampler.one(prose_words)),
        sampler.text(string.digits + "!", 1, 5),
    )
    word_password = sampler.one(array(word_password, lower(word_password)))
    bare_token = sampler.text(_ALPHANUMERIC, 24, 48)
    uuid = concat_ws(
        "-", *(sampler.text(_HEX, length, length) for length in (8, 4, 4, 4, 12))
    )
    service_prefixes = ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza")
    secrets = (
        (
            maybe(secret_assignment),
            add_prefix(["AKIA", "ASIA"], sampler.text(_CAPITALS, 16, 16)),
        ),
        (
            empty,
            add_prefix(
                ["AKIA", "ASIA"],
                sampler.text(string.ascii_uppercase + "234567", 16, 16),
            ),
        ),
        # Oversample keys without digits: at 1 in 28, they are too rare for the random forest to tell from uppercase words.
        (
            empty,
            add_prefix(["AKIA", "ASIA"], sampler.text(string.ascii_uppercase, 16, 16)),
        ),
        (
            maybe(secret_assignment),
            add_prefix(service_prefixes, sampler.text(_ALPHANUMERIC, 20, 48)),
        ),
        (maybe(lit("Bearer ")), jwt),
        (maybe(secret_assignment), private_key),
        (
            lit("Authorization: Basic "),
            base64(
                concat_ws(":", sampler.one(code_words), word_password).cast("binary")
            ),
        ),
        (secret_assignment, randomize_case(sampler.text(_HEX, 12, 31))),
        (secret_assignment, randomize_case(sampler.text(_HEX, 32, 64))),
        (secret_assignment, sampler.text(_ALPHANUMERIC + "+/", 16, 64)),
        (secret_context, sampler.text(_ALPHANUMERIC + "!#%&*@", 8, 20)),
        (secret_context, word_password, *_NON_SENSITIVE_PATHS, *_SETTINGS_PATHS),
        (secret_assignment, uuid),
        (
            secret_context,
            sampler.one(
                array(
                    sampler.text(_ALPHANUMERIC, 8, 24),
                    sampler.text(_ALPHANUMERIC, 8, 200),
                )
            ),
        ),
        (empty, bare_token, *_SETTINGS_PATHS),
    )
    placeholders = (
        "your_%s_here",
        "${%S}",
        "<%S>",
        "{{%s}}",
        "example-%s",
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "********",
    )
    false_positives = (
        (empty, randomize_case(sample_phrase(prose_words, 4, 7, ""))),
        (
            empty,
            initcap(
                concat(
                    sample_phrase(prose_words, 2, 4, ""),
                    sampler.text(string.ascii_lowercase, 2, 10),
                )
            ),
        ),
        (
            empty,
            randomize_case(
                concat(
                    sampler.text("aeinorsthdl", 10, 16),
                    sample_phrase(prose_words, 2, 3, ""),
                )
            ),
        ),
        # Out-of-vocabulary uppercase strings differ from keys without digits only in their prefix.
        (empty, sampler.text(string.ascii_uppercase, 20, 20)),
        (maybe(non_secret_assignment), sampler.text(string.digits, 16, 24)),
        (maybe(non_secret_assignment), randomize_case(sampler.text(_HEX, 16, 64))),
        (non_secret_assignment, sampler.text(_ALPHANUMERIC + "+/", 16, 64)),
        (maybe(non_secret_assignment), uuid),
        (
            maybe(secret_assignment),
            randomize_case(sample_phrase(code_words, 3, 5, "_")),
        ),
        (
            maybe(secret_assignment),
            replace(initcap(sample_phrase(code_words, 3, 5, " ")), lit(" ")),
        ),
        (
            secret_assignment,
            concat(
                sample_phrase(code_words, 2, 3, "."),
                sampler.one(_string_array_literal(("", "()", "("))),
            ),
        ),
        (
            secret_context,
            printf(
                sampler.one(_string_array_literal(placeholders)),
                sampler.one(code_words),
            ),
        ),
        (secret_context, word_password, *_TEST_PATHS),
        (
            secret_context,
            sampler.one(
                _string_array_literal(
                    (
                        "password",
                        "secret",
                        "string",
                        "required",
                        "option",
                        "argument",
                        "followed",
                    )
                )
            ),
        ),
        (empty, bare_token, *_NON_SENSITIVE_PATHS, *_TEST_PATHS),
        (
            maybe(lit("https://host.")),
            concat_ws(
                "/",
                sample_phrase(code_words, 2, 5, "/"),
                sampler.text(_ALPHANUMERIC, 0, 12),
            ),
        ),
    )

    def build_template(
        is_secret: bool, left_context: Column, value: Column, *paths: str
    ) -> Column:
        path = sampler.one(
            _string_array_literal(
                paths or (*_NON_SENSITIVE_PATHS, *_SETTINGS_PATHS, *_TEST_PATHS)
            )
        ).alias("path")
        return struct(
            path,
            left_context.alias("lead"),
            value.alias("candidate"),
            lit(is_secret).alias("is_secret"),
        )

    templates = [build_template(True, *spec) for spec in secrets] + [
        build_template(False, *spec) for spec in false_positives
    ]
    example = coalesce(
        *(
            when(col("id") % len(templates) == index, template)
            for index, template in enumerate(templates)
        )
    )
    rows = spark.range(size, numPartitions=1).withColumn(
        "prose", _string_array_literal(words or PROGRAM_WORDS)
    )
    closing_delimiter = when(col("lead").contains("://"), "@db/").otherwise(
        regexp_extract("lead", "[\"']$", 0)
    )
    return rows.select("*", inline(array(example))).select(
        "path",
        right(
            concat_ws(" ", sample_phrase(prose_words, 0, 8, " "), "lead"),
            lit(CONTEXT_CHARS),
        ).alias("before"),
        "candidate",
        left(
            concat_ws(" ", closing_delimiter, sample_phrase(prose_words, 0, 8, " ")),
            lit(CONTEXT_CHARS),
        ).alias("after"),
        "is_secret",
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return split(lit("\t".join(values)), "\t")


class _DeterministicSampler:
    """Build pseudo-random column expressions by hashing the row ``id``, so results are stable across recomputation."""

    def __init__(self, seed: int):
        self._seed, self._numbers = seed, count()

    def one(self, choices: Column) -> Column:
        return choices[self._below(F.size(choices))]

    def several(self, choices: Column, min_count: int, max_count: int) -> Column:
        slots = array_repeat(
            lit(0), min_count + self._below(lit(max_count - min_count + 1))
        )
        return transform(
            slots, lambda _, index: choices[self._below(F.size(choices), index)]
        )

    def text(self, alphabet: str, min_length: int, max_length: int) -> Column:
        return array_join(
            self.several(_string_array_literal(alphabet), min_length, max_length), ""
        )

    def _below(self, upper_bound: Column, *extra_hash_cols: Column) -> Column:
        return pmod(
            xxhash64("id", lit(self._seed), lit(next(self._numbers)), *extra_hash_cols),
            upper_bound,
        ).cast("int")
