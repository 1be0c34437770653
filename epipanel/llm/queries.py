"""Queries that run each corpus operator on a full table. Most take a SparkSession and the Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from epipanel.llm.byte_bpe import ByteVocabulary, encode_documents
from epipanel.llm.chat_format import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from epipanel.llm.decontamination import find_benchmark_matches
from epipanel.llm.language_model import score_documents, train_ngram_model
from epipanel.llm.manifest import write_manifest
from epipanel.llm.manifest_proofs import verify_documents
from epipanel.llm.minhash import Similarity
from epipanel.llm.near_duplicates import find_near_duplicate_groups
from epipanel.llm.quality_rules import evaluate_quality
from epipanel.llm.repeated_passages import find_repeated_passages
from epipanel.llm.secret_examples import train_bootstrap_model
from epipanel.llm.secret_scan import find_secrets
from epipanel.llm.token_files import JsonTokenizer, read_token_files, write_token_files
from epipanel.llm.toxicity import score_toxicity, train_toxicity_model
from epipanel.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, evaluate_urls
from epipanel.runtime import new_scratch_dir, create_summary_df

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 2
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on six of seven folds; the remaining fold is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    scores = score_documents(docs, train_ngram_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and whether it passes the quality filter."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        size("removed_lines").alias("n_removed_lines"),
        "removed_words",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(docs, benchmark).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three of four folds; the remaining fold is ``held_out``.

    Negative labels (0) are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = col("toxic") == 1
    n_toxic, n_labelled = labels.select(count_if(is_toxic), count("toxic")).first()
    model = train_toxicity_model(
        docs.filter(~held_out),
        labels.filter(is_toxic),
        prior=(n_toxic + 0.1) / (n_labelled + 1),
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group under a Jaccard index of 0.85 on three-word shingles, and whether it is the one kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        Similarity(threshold=0.85, shingle_words=3),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a passage of 50+ words shared across documents. All but the first are duplicates."""
    duplicates = find_repeated_passages(read_table(spark, data_dir, "documents"))
    first_occurrences = duplicates.select(
        "source_doc_id", "source_start_word", "source_end_word"
    ).distinct()
    occurrences = duplicates.select(
        "doc_id", "start_word", "end_word", "source_doc_id", "identity"
    ).union(first_occurrences.select("*", "source_doc_id", lit(1.0)))
    return occurrences.withColumn("n_words", col("end_word") - col("start_word"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests for comparison with another tokenizer's output."""
    vocabulary = ByteVocabulary.from_file(BYTE_VOCABULARY)
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        packed=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and of the text under the loss mask."""
    parsed_turns = parse_turns(col("formatted"))
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    round_tripped = format_conversations(turns).select(
        "conv_id",
        parsed_turns.alias("turns"),
        loss_text.alias("trained"),
        length("formatted").alias("formatted_chars"),
    )
    serialised_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return round_tripped.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialised_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        col("formatted_chars").cast("long"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and token ID checksum."""
    path = new_scratch_dir(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        JsonTokenizer.from_file(WORD_VOCABULARY),
        END_ID,
    )
    stored_docs = read_token_files(spark, path, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of credentials in the documents. The credential values are not included."""
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, train_bootstrap_model(docs)).select(
        "doc_id", "start", "end", "probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching rule. Unmatched URLs are allowed."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"),
        create_summary_df(spark, URL_RULES, RULES_SCHEMA),
    ).drop("url")


def manifest_digests(released_docs: DataFrame, received_docs: DataFrame) -> DataFrame:
    """Verify ``received_docs`` against a manifest of ``released_docs``, with a digest of each document's proof."""
    verification_results = verify_documents(
        received_docs,
        write_manifest(
            released_docs, new_scratch_dir(released_docs.sparkSession, "manifest")
        ),
    )
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    proof_digest = sha2(sibling_hashes, 256).alias("proof_sha256")
    return verification_results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null ``doc_id`` are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
