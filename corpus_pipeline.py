"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last return the ``documents`` schema and drop any other columns. Every stage accepts an empty table, and texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from epipanel.llm.byte_bpe import ByteVocabulary, encode_documents
from epipanel.llm.decontamination import drop_contaminated
from epipanel.llm.near_duplicates import drop_near_duplicates
from epipanel.llm.quality_rules import apply_quality_rules
from epipanel.llm.queries import BYTE_VOCABULARY, read_table
from epipanel.llm.secret_examples import train_bootstrap_model
from epipanel.llm.secret_scan import redact_secrets
from epipanel.runtime import new_scratch_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, empty, short, repetitive or mostly boilerplate documents.

    Duplicate rows count as one document and are kept or dropped together.
    """
    return apply_quality_rules(docs.select(*DOCUMENT_COLUMNS))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ID. Rows with a null ID or no words are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row, including duplicates, whose text contains a ``benchmark`` item of at least five words.

    Null and empty texts never match.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, including duplicates, and null text stays null."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS), train_bootstrap_model(docs))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and add the SHA-256 digest of the decoded bytes.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    encoded = encode_documents(
        docs, ByteVocabulary.from_file(BYTE_VOCABULARY), round_trip=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results as Parquet in a shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
