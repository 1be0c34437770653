"""Detect and redact credentials: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings and then compiled to a single SQL expression. Candidate matching,
feature extraction, scoring and redaction all use built-in row-level functions, so no document text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epipanel.llm.corpus import (
    deterministic_sample,
    bind_once,
    sanitize_text,
    unpack_with_text,
)
from epipanel.runtime import materialize

CONTEXT_CHARS = 48
DICTIONARY_WORDS = 3000
# Keywords that indicate a credential, a non-secret identifier and a placeholder value, respectively.
_SECRET_KEYWORDS = "passw(?:or)?d|pwd|passphrase|secret|token|key|credentials?|auth|authorization|bearer"
_NON_SECRET_KEYWORDS = "commit|revision|sha-?[0-9]*(?:sum)?|md5|checksum|digest|hash|etag|integrity|[gu]?u?id|order|serial"
_PLACEHOLDER_KEYWORDS = "example|sample|dummy|placeholder|your|changeme|redacted|xxxx"
# Access key prefixes of widely used services.
_KEY_PREFIXES = r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN"
# Path fragments that suggest placeholder values and real credentials, respectively.
_TEST_PATHS = "test|example|sample|fixture|mock|docs?/"
_SETTINGS_PATHS = r"\.env|conf|setting|secret|credential|deploy"

# A private key spans from its BEGIN marker to its END marker, including any headers, quotes or escaped line breaks.
# A truncated key spans its headers and the Base64 lines that follow them.
_BEGIN, _END = (
    f"-----{marker} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)
_BASE64 = "[A-Za-z0-9+/=]"
_LINE_BREAK = r"""(?:[\s"',]|\\++[rn]?|\+\s)"""
_COMPLETE_KEY_PATTERN = (
    rf"(?s:(?!{_BASE64}{{16}}|-----).)*+{_BASE64}(?:[^-]++|-(?!----))*+{_END}"
)
_TRUNCATED_KEY_PATTERN = (
    rf"(?:{_LINE_BREAK}*+[\w-]++: [^\n\\]*+)*+(?:{_LINE_BREAK}*+{_BASE64}{{16,}}+)++"
    rf"""(?:{_LINE_BREAK}++{_BASE64}++(?![^\r\n\\"']))?"""
)
# Value prefixes: the username in a URL, a command-line option, or an assignment with an optional HTTP auth scheme.
_USER = r"://[^\s:@/]*+:"
_OPTION = rf"""--\w[\w-]*+(?<=(?i:{_SECRET_KEYWORDS}))[ \t]++["']?+"""
_ASSIGNMENT_PATTERN = r"""(?:\\?["'])?+[ \t]*+(?:=>|:=|[=:])[ \t]*+(?:\\?["'])?+(?:(?i:basic|bearer|token)[ \t]++)?+"""
_VALUE_PREFIX_PATTERN = f"^(?:{_USER}|{_OPTION}|{_ASSIGNMENT_PATTERN})"
_VALUE_PATTERN = (
    r"""(?:(?<=")[^\s"\\]{4,}+(?=\\?")|(?<=')[^\s'\\]{4,}+(?=\\?')|[^\s"',;]{6,}+)"""
)
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+"
    rf"""(?:(?!=)|(?<!(?i:{_SECRET_KEYWORDS}))={{1,2}}(?![^\s"',;]))"""
)
# A candidate is a private key, the password in a URL, the value assigned to a name like "password", or any long
# key-like token. A match is a candidate plus its prefix, and both are unbounded in length. The leading lookahead skips
# the costlier alternatives at alphanumeric characters, where they cannot start.
_CANDIDATE_PATTERN = (
    rf"""(?![A-Za-z0-9])(?:{_BEGIN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})|{_USER}[^\s/"'<>]+(?=@)"""
    rf"|(?<![\w-]){_OPTION}(?!-){_VALUE_PATTERN}|(?<=[A-Za-z])(?={_ASSIGNMENT_PATTERN})(?<=(?i:{_SECRET_KEYWORDS})){_ASSIGNMENT_PATTERN}"
    rf"(?!-----BEGIN){_VALUE_PATTERN})|{_LONG_TOKEN_PATTERN}"
)


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier: a dictionary of common words and one SQL expression per tree over the ``features`` array."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]
    min_probability: float = 0.5

    @classmethod
    def of_forest(
        cls, forest: RandomForestClassificationModel, dictionary: Sequence[str]
    ) -> "SecretModel":
        tree_debug_lines = (
            tree.toDebugString.splitlines()[1:] for tree in forest.trees
        )
        return cls(
            tuple(dictionary),
            tuple(_tree_to_sql(iter(lines)) for lines in tree_debug_lines),
        )

    def probability(self, features: Column) -> Column:
        """Return the fraction of trees that classify a finding with these ``features`` as a secret."""
        # The trees have thousands of nodes and are parsed as one SQL string, so a lambda binds the input to a known name.
        vote_fraction = expr(
            f"features -> ({' + '.join(self.trees)}) / {len(self.trees)}"
        )
        return call_function("transform", array(features), vote_fraction)[0]


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top ``size`` words of three to eight lowercase ASCII letters, ranked by document frequency."""
    words = array_distinct(
        regexp_extract_all(
            sanitize_text(), lit(r"(?<![^ \n])[a-z]{3,8}+(?![^ \n.,])"), 0
        )
    )
    doc_counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in doc_counts.orderBy(desc("count"), "word").limit(size).collect()
    ]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 50_000,
    trees: int = 25,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on at most ``max_findings`` labelled findings.

    ``findings`` needs the columns ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``. ``find_secrets``
    returns all but the label, so reviewed findings can be reused for training. Unlabelled rows are dropped and other
    nulls are treated as empty strings. Both classes must be present.
    """
    words = tuple(
        sorted({word for word in dictionary if re.fullmatch("[a-z]{3,8}", word)})
    )
    text_cols = [
        sanitize_text(name).alias(name)
        for name in ("path", "before", "candidate", "after")
    ]
    labelled_df = findings.select(
        *text_cols, col("is_secret").cast("int").alias("label")
    ).dropna()
    # The sample is a single sorted partition, so the same seed gives the same forest on any cluster.
    sample_df = deterministic_sample(labelled_df, max_findings, seed)
    features = extract_finding_features(
        *map(col, ("path", "before", "candidate", "after")), words
    )
    training_df = materialize(
        sample_df.select(array_to_vector(features).alias("features"), "label")
    )
    if tuple(training_df.select(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("the findings must include both secrets and false alarms")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=14, minInstancesPerNode=2, seed=seed
    ).fit(training_df)
    return SecretModel.of_forest(forest, words)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    all_candidates: bool = False,
) -> DataFrame:
    """Return one row per secret (per candidate if ``all_candidates``) with its predicted ``probability``.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based character offsets into the document identified by
    ``doc_id`` and ``text_hash``. ``candidate`` holds the matched text, so the result is itself sensitive; ``before``
    and ``after`` hold its context. ``path_col`` names the column with the document's source path. Null paths and texts
    are treated as empty, null ids are preserved, and rows with the same id, path and text are deduplicated. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        sanitize_text(path_col).alias("path"),
        sanitize_text().alias("text"),
    )
    key_cols = ["doc_id", "path", "text_hash"]
    candidates = _scan(col("path"), col("text"), model)["candidates"]
    candidates_df = input_df.select(
        "doc_id", "path", xxhash64("text").alias("text_hash"), inline_outer(candidates)
    )
    cumulative_window = Window.partitionBy(*key_cols).orderBy("number")
    findings_df = (
        candidates_df.filter(col("number").isNotNull())
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + F.length("candidate")).over(cumulative_window)
        )
        .withColumn("start", col("end") - F.length("candidate"))
        .select(
            *key_cols, "start", "end", "before", "candidate", "after", "probability"
        )
    )
    return (
        findings_df
        if all_candidates
        else findings_df.filter(col("probability") >= model.min_probability)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret with ``mask`` and recompute ``n_chars``.

    All rows are kept, including duplicates. Null texts stay null, and all other columns are unchanged.
    """

    def build_redacted_text(scan_result: Column) -> Column:
        def redact_segment(gap: Column, finding: Column) -> Column:
            value = when(
                finding["probability"] >= model.min_probability, mask
            ).otherwise(finding["candidate"])
            return concat_ws("", gap, finding["lead"], value)

        return array_join(
            zip_with(scan_result["gaps"], scan_result["candidates"], redact_segment), ""
        )

    input_df = docs.select(
        struct("*").alias("row"),
        sanitize_text(path_col).alias("path"),
        sanitize_text().alias("text"),
    )
    redacted_text = bind_once(
        _scan(col("path"), col("text"), model), build_redacted_text
    )
    return unpack_with_text(input_df, when(col("row.text").isNotNull(), redacted_text))


def _scan(path: Column, text: Column, model: SecretModel) -> Column:
    """Return a struct of the scored ``candidates`` with their prefixes, and the unmatched text around them (``gaps``)."""

    def add_probability(finding: Column) -> Column:
        features = extract_finding_features(
            path,
            finding["before"],
            finding["candidate"],
            finding["after"],
            model.dictionary,
        )
        return finding.withField("probability", model.probability(features))

    def build_scan_result(gaps: Column, matches: Column) -> Column:
        def build_finding(match: Column, index: Column) -> Column:
            prefix = regexp_extract(match, _VALUE_PREFIX_PATTERN, 0)
            # A long variable name is itself a candidate, so include the previous match in the context.
            before = concat_ws(
                "",
                get(matches, index - 1),
                gaps[index],
                regexp_replace(prefix, r"\s+", " "),
            )
            return struct(
                index.alias("number"),
                prefix.alias("lead"),
                (F.length(gaps[index]) + F.length(prefix)).alias("gap"),
                right(before, lit(CONTEXT_CHARS)).alias("before"),
                substr(match, F.length(prefix) + 1).alias("candidate"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        return struct(
            gaps.alias("gaps"),
            transform(transform(matches, build_finding), add_probability).alias(
                "candidates"
            ),
        )

    def extract_candidates(gaps: Column) -> Column:
        matches = regexp_extract_all(
            when(F.size(gaps) > 1, text).otherwise(""), lit(_CANDIDATE_PATTERN), 0
        )
        return bind_once(matches, lambda matches: build_scan_result(gaps, matches))

    return bind_once(split(text, _CANDIDATE_PATTERN), extract_candidates)


def extract_finding_features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    """Return the feature vector of a finding as an array of doubles."""
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = (
        length,
        # Character classes and the transitions between them.
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[g-zG-Z]"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(?s)(.)(?=\1)"),
        _count_dictionary_chars(candidate, dictionary) / length,
        candidate.rlike(f"^(?:{_KEY_PREFIXES})"),
        candidate.rlike(f"(?i){_PLACEHOLDER_KEYWORDS}|^[$<{{%]"),
        # The document's source path, and whether the candidate is itself part of a path or URL.
        path.rlike(f"(?i){_TEST_PATHS}"),
        path.rlike(f"(?i){_SETTINGS_PATHS}"),
        before.rlike(r"[/.]\z") | after.rlike(r"^\.\w") | candidate.startswith("/"),
        # Surrounding context.
        before.rlike(rf"(?i)(?:{_SECRET_KEYWORDS})\W{{1,6}}(?:is |basic )?\z"),
        before.endswith(":") & after.startswith("@"),
        before.rlike(rf"(?i)(?<![a-z])(?:{_NON_SECRET_KEYWORDS})\W{{1,6}}\z"),
        before.rlike(r"""[=:>]\s*["']?\z"""),
        concat_ws(" ", before, after).rlike(f"(?i)(?:{_PLACEHOLDER_KEYWORDS})(?!\\.)"),
    )
    return array(*(feature.cast("double") for feature in features))


def _count_dictionary_chars(candidate: Column, dictionary: Sequence[str]) -> Column:
    """Count the candidate's characters that are covered by at least one dictionary word."""
    sql_word_list = ", ".join(f"'{word}'" for word in dictionary) or "NULL"
    longest_word_length = expr(
        "letters -> aggregate(array(3, 4, 5, 6, 7, 8), 0,"
        f" (best, size) -> if(size <= length(letters) AND left(letters, size) IN ({sql_word_list}), size, best))"
    )
    lookaheads = regexp_extract_all(lower(candidate), lit("(?s)(?=([a-z]{0,8}))."), 1)

    def update_coverage(acc: Column, word_length: Column) -> Column:
        remaining = greatest(acc[1], word_length)
        return array(acc[0] + (remaining > 0).cast("int"), remaining - 1)

    return aggregate(
        call_function("transform", lookaheads, longest_word_length),
        array(lit(0), lit(0)),
        update_coverage,
    )[0]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib tree debug string (If, Else and Predict lines) to a SQL expression."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
