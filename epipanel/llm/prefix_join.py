"""Sort-merge range join that matches keys to the prefixes they start with.

In byte order, the keys with a given prefix form an interval, and any two such intervals are either nested or disjoint.
A single sweep over the sorted union of keys and prefixes therefore joins them: a stack tracks the open intervals, and
each key matches every interval on the stack. Neither side is broadcast or held in memory.

For parallelism, the data is range-partitioned on sampled boundaries, and each prefix is replicated to every range that
its interval overlaps. The sort key includes the row number, so the rows of a skewed key spread over many ranges.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode_outer,
    isnull,
    lit,
    substring,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from epipanel.llm.corpus import deterministic_sample
from epipanel.llm.workers import Columns, map_batch_stream

# Samples per range and maximum bytes per sample. Sampling affects only the partitioning, never the result.
SAMPLED_PER_RANGE, SAMPLED_BYTES = 20, 512
# Sentinel bytes that never occur in UTF-8. The first terminates a key; the second sorts after all keys with a prefix.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"


def join_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the rows of ``keys`` that match a prefix, with each ``value`` in ``matches``, shortest prefix first.

    ``keys`` has a ``key``, a unique ``row`` number and any other columns; ``prefixes`` has a unique ``prefix`` and its
    ``value``. Keys and prefixes must be non-null, valid UTF-8. Both inputs are scanned three times.
    """
    n_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = concat(
        col("key").cast("binary"),
        lit(_END_OF_KEY),
        col("row").cast("string").cast("binary"),
    )
    intervals = prefixes.select(col("prefix").cast("binary").alias("point"), "value")
    events = (
        keys.withColumn("point", sort_key)
        .drop("key")
        .unionByName(intervals, allowMissingColumns=True)
    )
    boundaries = _compute_range_boundaries(events, n_ranges)

    @arrow_udf("array<int>")
    def find_overlapping_ranges(points: pa.Array, prefix_flags: pa.Array) -> pa.Array:
        spans = (
            range(
                bisect_right(boundaries, point),
                bisect_right(boundaries, point + _END_OF_INTERVAL * is_prefix) + 1,
            )
            for point, is_prefix in zip(
                points.to_pylist(), prefix_flags.to_pylist(), strict=True
            )
        )
        return pa.array(map(list, spans), pa.list_(pa.int32()))

    assigned_events = events.withColumn(
        "range", explode_outer(find_overlapping_ranges("point", isnull("row")))
    )
    sorted_events = assigned_events.repartitionById(
        n_ranges, "range"
    ).sortWithinPartitions("range", "point")
    matches_field = StructField(
        "matches", ArrayType(events.schema.toNullable()["value"].dataType)
    )
    return map_batch_stream(
        sorted_events,
        _sweep_prefix_matches,
        StructType([*keys.drop("key").schema.toNullable(), matches_field]),
    )


def _compute_range_boundaries(events: DataFrame, n_ranges: int) -> list[bytes]:
    sample = deterministic_sample(events.select("point"), SAMPLED_PER_RANGE * n_ranges)
    points = sorted(
        bytes(row[0])
        for row in sample.select(substring("point", 1, SAMPLED_BYTES)).collect()
    )
    return (
        [points[len(points) * i // n_ranges] for i in range(1, n_ranges)]
        if points
        else []
    )


def _sweep_prefix_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    # Each stack entry holds an open interval's upper bound and the values of that interval and all enclosing ones.
    stack: list[tuple[bytes, list]] = []
    current_range = None
    for batch in batches:
        matched_indices, matches = [], []
        events = zip(
            *(batch[name].to_pylist() for name in ("range", "point", "row", "value")),
            strict=True
        )
        for index, (range_id, point, row, value) in enumerate(events):
            if range_id != current_range:
                stack, current_range = [], range_id
            while stack and stack[-1][0] <= point:
                stack.pop()
            enclosing_values = stack[-1][1] if stack else []
            if row is None:
                stack.append((point + _END_OF_INTERVAL, [*enclosing_values, value]))
            elif enclosing_values:
                matched_indices.append(index)
                matches.append(enclosing_values)
        matched_batch = batch.take(pa.array(matched_indices, pa.int64()))
        yield dict(
            zip(matched_batch.schema.names, matched_batch.columns, strict=True),
            matches=matches,
        )
