"""Group rare spelling variants of a word under its frequent form.

The texts are scanned once to count words; all later steps use that vocabulary. An equi-join on PartEnum signatures of
each word's letters generates candidate pairs, which are verified by Hamming distance and then by edit distance.

Signatures ignore letter order, so any number of anagrams can share one and skew the join. Such hot keys are split: each
word is keyed by its full spelling and by each single-letter deletion that the signature allows. Words one edit apart
still share a join key, and a word's candidate count is bounded by its number of possible edits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    length,
    levenshtein,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from epipanel.llm.corpus import Materializer, ascii_lower, select_texts, working_tables
from epipanel.llm.part_enum import MAX_DISTANCE, LetterVectors, PartEnum
from epipanel.llm.words import mix64
from epipanel.llm.workers import Columns, map_batches
from epipanel.runtime import materialize

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
# A signature shared by more words than this is a hot key. This affects only how words are joined, never the result.
WORDS_PER_SIGNATURE = 128

_KEYED_WORD_SCHEMA = "word string, n long, vector long, key long"


@dataclass(frozen=True)
class VariantRules:
    """Minimum word length, minimum word count, and minimum frequency ratio of a preferred form to its variant."""

    min_letters: int = 6
    min_count: int = 5
    min_ratio: float = 5

    def __post_init__(self):
        if self.min_letters < 1 or self.min_ratio <= 1:
            raise ValueError(
                "a word needs a letter, and a form must be more frequent than its word"
            )


def extract_word_occurrences(
    docs: DataFrame,
    rules: VariantRules = VariantRules(),
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for each maximal run of at least ``rules.min_letters`` letters.

    Only A to Z are lowercased. Texts are never truncated, and null or empty texts yield no words. Duplicate rows are
    counted again, null ids are preserved, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{rules.min_letters},}}"), 0
    )
    matches_df = (
        select_texts(docs)
        .select("doc_id", explode_outer(matches).alias("run"))
        .filter("run IS NOT NULL")
    )
    return matches_df.select("doc_id", ascii_lower(col("run")).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return one row per ``word`` that meets the length and count thresholds, with its count ``n`` and its group.

    ``n_near`` counts its neighbours: qualifying words that differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbour, with ties broken by code-point order, and ``form_n`` is its count. Both are
    null unless ``form_n`` is at least ``rules.min_ratio`` times ``n``. ``root`` identifies the group: it is the last
    word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and empty input returns no rows.
    """
    word_counts = (
        occurrences.select(make_valid_utf8("word").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    is_eligible = when(length("word") >= rules.min_letters, col("n")) >= rules.min_count
    with working_tables(occurrences.sparkSession, "spelling-variants") as materializer:
        vocabulary = materializer(word_counts.filter(is_eligible).hint("rebalance"))
        directed_pairs = (
            struct(col(f"{src}.word"), col(dst).alias("near"))
            for src, dst in ("ab", "ba")
        )
        neighbour_stats = (
            find_one_edit_pairs(vocabulary, materializer, scheme)
            .select(inline(array(*directed_pairs)))
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                min_by("near", struct(-col("near.n"), "near.word")).alias("best"),
            )
        )
        form = when(col("best.n") >= rules.min_ratio * col("n"), col("best"))
        forms_df = vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            coalesce(form["word"], "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
        return materialize(_resolve_roots(materializer(forms_df), rules, materializer))


def find_one_edit_pairs(
    vocabulary: DataFrame, materializer: Materializer, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return the distinct word pairs at edit distance one, as structs ``a`` and ``b`` of ``word`` and ``n``."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        vectors = LetterVectors(batch["word"])
        signatures = scheme.signatures(vectors)
        rows, choices = np.indices(signatures.shape).reshape(2, -1)
        signature_cols = {
            "vector": vectors.folded()[rows].view(np.int64),
            "key": signatures.ravel().view(np.int64),
        }
        return {
            "word": batch["word"].take(rows),
            "n": batch["n"].take(rows),
            "choice": choices,
            **signature_cols,
        }

    def split_hot_keys(batch: pa.RecordBatch) -> Columns:
        vectors = LetterVectors(batch["word"])
        is_hot = batch["crowded"].is_valid().to_numpy(zero_copy_only=False)
        word_hashes, deletion_hashes = vectors.spellings()
        deletable = (
            scheme.deletable(vectors, batch["choice"].to_numpy())
            & is_hot[vectors.owners]
        )
        expanded = batch.take(
            np.append(np.arange(len(batch)), vectors.owners[deletable])
        )
        keys = expanded["key"].to_numpy() ^ mix64(
            np.append(word_hashes * is_hot, deletion_hashes[deletable])
        ).view(np.int64)
        return {
            "word": expanded["word"],
            "n": expanded["n"],
            "vector": expanded["vector"],
            "key": keys,
        }

    signatures_df = map_batches(
        vocabulary.select("word", "n"),
        compute_signatures,
        f"{_KEYED_WORD_SCHEMA}, choice long",
    )
    hot_keys = (
        signatures_df.groupBy("key")
        .agg(count("*").alias("crowded"))
        .filter(col("crowded") > WORDS_PER_SIGNATURE)
    )
    keyed_df = map_batches(
        signatures_df.join(materializer(hot_keys), "key", "left"),
        split_hot_keys,
        _KEYED_WORD_SCHEMA,
    )
    join_condition = (
        (col("a.key") == col("b.key"))
        & (bit_count(col("a.vector").bitwiseXOR(col("b.vector"))) <= MAX_DISTANCE)
        & (col("a.word") < col("b.word"))
        & (levenshtein("a.word", "b.word", threshold=1) == 1)
    )
    # Force a sort-merge join: the planner underestimates the generated rows and might otherwise broadcast them.
    pairs_df = (
        keyed_df.alias("a").hint("merge").join(keyed_df.alias("b"), join_condition)
    )
    return pairs_df.select(
        *(struct(f"{side}.word", f"{side}.n").alias(side) for side in "ab")
    ).distinct()


def _resolve_roots(
    words_df: DataFrame, rules: VariantRules, materializer: Materializer
) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping, which doubles the number of links followed in each pass.

    Counts grow by a factor of at least ``rules.min_ratio`` per link, which bounds the chain length.
    """
    max_count_ratio = words_df.select(F.max("form_n") / F.min("n")).first()[0] or 1
    max_chain_length = math.ceil(math.log(max_count_ratio, rules.min_ratio))
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        pointers_df = words_df.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        updated_df = words_df.join(pointers_df, "root", "left").withColumn(
            "root", coalesce("further", "root")
        )
        words_df = materializer(updated_df.select(words_df.columns))
    return words_df
