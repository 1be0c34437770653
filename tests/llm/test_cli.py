"""Tests for the corpus operator CLI."""

import pytest

from epipanel.llm import cli, queries
from epipanel.llm.token_files import read_token_files
from epipanel.llm.url_filter import RULES_SCHEMA
from tests.helpers import assert_rows_equal
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    """Write three documents (the last duplicates the first), the second as a benchmark item, and all as one conversation."""
    root = tmp_path_factory.mktemp("corpus")
    docs = documents(prose(i % 2, 60) for i in range(3))
    docs.write.parquet(f"{root}/docs")
    docs.filter("doc_id = 1").selectExpr(
        "doc_id", "doc_id AS item_id", "text"
    ).write.parquet(f"{root}/second")
    docs.selectExpr(
        "7L AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    ).write.parquet(f"{root}/turns")
    return root


@pytest.mark.parametrize(
    ("command", "ids"),
    [
        ("score --input {0}/docs --training {0}/second --order 3", [0, 1, 2]),
        ("clean --input {0}/docs --host lang", [0, 1, 2]),
        ("decontaminate --input {0}/docs --benchmark {0}/second", [0, 2]),
        ("rate-toxicity --input {0}/docs --toxic {0}/second --prior 0.3", [0, 1, 2]),
        ("deduplicate --input {0}/docs --threshold 0.9", [0, 1]),
        ("cut-passages --input {0}/docs", [0, 1, 2]),
        ("redact --input {0}/docs", [0, 1, 2]),
        ("encode --input {0}/docs --ranks " + queries.BYTE_VOCABULARY, [0, 1, 2]),
        ("format-chats --input {0}/turns --turns-per-part 2", [7, 7]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_rows(spark, folder, tmp_path, command, ids):
    cli.main([*command.format(folder).split(), "--output", f"{tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_rows_equal(result.select(result.columns[0]), zip(ids))


def test_token_files_are_written_to_the_output(spark, folder, tmp_path):
    options = ["--tokenizer", queries.WORD_VOCABULARY, "--end-id", "5"]
    cli.main(
        [
            "write-tokens",
            "--input",
            f"{folder}/docs",
            "--output",
            f"{tmp_path}/tokens",
            *options,
        ]
    )
    assert [
        row.token_ids[-1]
        for row in read_token_files(spark, f"{tmp_path}/tokens").collect()
    ] == [5, 5, 5]


def run(spark, command: str, output):
    cli.main([*command.split(), "--output", str(output)])
    return spark.read.parquet(str(output))


def test_documents_verify_against_manifest_with_none_missing(
    spark, folder, tmp_path, capsys
):
    cli.main(["seal", "--input", f"{folder}/docs", "--output", f"{tmp_path}/manifest"])
    merkle_root = capsys.readouterr().out.strip()
    options = f"--input {folder}/docs --manifest {tmp_path}/manifest"
    assert_rows_equal(
        run(spark, f"verify {options}", tmp_path / "proofs").select("folded_root"),
        [(merkle_root,)] * 3,
    )
    assert run(spark, f"list-missing {options}", tmp_path / "missing").isEmpty()


def test_group_spellings_respects_min_count(spark, folder, tmp_path):
    words = run(
        spark,
        f"group-spellings --input {folder}/docs --min-count 2",
        tmp_path / "words",
    )
    assert_rows_equal(
        words.select("word"), [(word,) for word in prose(0, 60) if len(word) >= 6]
    )


def test_url_filter_blocks_host_with_explicit_port(spark, table, tmp_path):
    table(
        "url string", [("http://spam.test:8080/",), ("http://fine.test/",)]
    ).write.parquet(f"{tmp_path}/pages")
    table(RULES_SCHEMA, [("spam.test", "", "block")]).write.parquet(f"{tmp_path}/rules")
    allowed_df = run(
        spark,
        f"filter-urls --input {tmp_path}/pages --rules {tmp_path}/rules",
        tmp_path / "kept",
    )
    assert_rows_equal(allowed_df, [("http://fine.test/",)])
