"""Tests for Spark driver memory usage across the many short stages of gradient boosting."""

import mmap
import os
import re
import sys
import threading
import time
from collections.abc import Callable
from datetime import date

import numpy as np
import pytest

from epipanel import runtime
from epipanel.models import trees
from epipanel.models.training import build_training_sets
from epipanel.queries import models
from epipanel.sources.feeds import MEASURE_NAMES
from tests.awkward_tables import write_tables

BROADCAST_BLOCK_SIZE_KEY = "spark.broadcast.blockSize"


@pytest.fixture(scope="module")
def training(table):
    a, b = np.random.default_rng(31).normal(size=(2, 200))
    df = table(
        "trial int, id int, a double, b double, y double",
        zip([0] * 200, range(200), a, b, a * b),
    )
    return build_training_sets(df, "trial", ["id"], ["a", "b"], "y", seed=1)[0]


@pytest.fixture(scope="module")
def weeks(tmp_path_factory) -> str:
    """Write a panel of 20 areas with one week in each of two years and return its directory."""
    rng = np.random.default_rng(32)
    rows = [
        {
            "week_end": day,
            "state_full": f"Area {area}",
            "state": f"A{area}",
            "region": "1",
            "population": 1e5,
        }
        | {name: float(rng.integers(1, 99)) for name in MEASURE_NAMES}
        for area in range(20)
        for day in (date(2021, 6, 5), date(2022, 6, 4))
    ]
    return write_tables(tmp_path_factory.mktemp("weeks"), area_weeks=rows)


def measure_bytes_per_broadcast(spark, iterations: int = 10) -> float:
    """Return the mean number of bytes the JVM allocates to broadcast one integer."""
    context = spark.sparkContext._jsc
    java = spark._jvm.java
    thread_bean = java.lang.management.ManagementFactory.getThreadMXBean()
    bean_class = java.lang.Class.forName("com.sun.management.ThreadMXBean")
    get_allocated_bytes = bean_class.getMethod("getCurrentThreadAllocatedBytes", None)
    context.broadcast(0)
    bytes_before = get_allocated_bytes.invoke(thread_bean, None)
    for i in range(iterations):
        context.broadcast(i)
    return (get_allocated_bytes.invoke(thread_bean, None) - bytes_before) / iterations


@pytest.fixture
def broadcast_costs(spark, monkeypatch):
    """Limit GBT fits to one tree and record the bytes allocated per small broadcast at the end of each fit."""
    costs, original_fit = [], trees.GBTRegressor.fit

    def fit_and_measure(estimator, df):
        model = original_fit(estimator, df)
        costs.append(measure_bytes_per_broadcast(spark))
        return model

    monkeypatch.setattr(trees, "TREES", 1)
    monkeypatch.setattr(trees.GBTRegressor, "fit", fit_and_measure)
    return costs


@pytest.fixture
def native_garbage(spark):
    """Yield a function that allocates and frees 40 MB off-heap and returns a probe for the fraction still resident."""
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    live_blocks = []
    pid = spark._jvm.java.io.File("/proc/self").getCanonicalFile().getName()

    def allocate_and_free() -> Callable[[], float]:
        blocks = [platform.allocateMemory(block_size) for _ in range(450)]
        for addr in blocks:
            platform.setMemory(addr, 1, block_size)
        # The allocator does not automatically return freed memory between live blocks to the OS.
        live_blocks.extend(blocks[::-9])
        freed = sorted(set(blocks) - set(live_blocks))
        for addr in freed:
            platform.freeMemory(addr)

        def resident_fraction() -> float:
            with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:
                entries = [
                    os.pread(
                        pagemap.fileno(),
                        8,
                        (addr + block_size // 2) // mmap.PAGESIZE * 8,
                    )
                    for addr in freed
                ]
            return np.mean(
                [int.from_bytes(entry, sys.byteorder) >> 63 for entry in entries]
            )

        return resident_fraction

    yield allocate_and_free
    for addr in live_blocks:
        platform.freeMemory(addr)


def test_boosting_allocates_under_one_megabyte_per_broadcast(
    spark, training, broadcast_costs
):
    trees.fit_boosted(training)
    [cost] = broadcast_costs
    assert cost < 1 << 20 < measure_bytes_per_broadcast(spark)


def test_broadcast_block_size_stays_small_until_last_overlapping_fit_exits(spark):
    def get_block_size() -> str:
        return spark.sparkContext.getConf().get(BROADCAST_BLOCK_SIZE_KEY, "4m")

    original_size = get_block_size()
    first_context = runtime.small_broadcasts(spark)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), runtime.small_broadcasts(spark):
        first_context.__exit__(None, None, None)
        size_after_first_exit = get_block_size()
        raise ZeroDivisionError
    assert (size_after_first_exit, get_block_size()) == (
        runtime.SMALL_BROADCAST_PIECE,
        original_size,
    )


def test_backtest_uses_small_broadcasts_for_every_year(spark, weeks, broadcast_costs):
    assert models.yearly_backtest(spark, weeks).collect()
    assert len(broadcast_costs) == 2 and max(broadcast_costs) < 1 << 20


def test_lean_driver_stops_heap_monitor_and_restores_block_size_on_error(spark):
    threads = set(threading.enumerate())
    size = spark.sparkContext.getConf().get(BROADCAST_BLOCK_SIZE_KEY, "4m")
    with pytest.raises(ZeroDivisionError), runtime.lean_driver(spark):
        raise ZeroDivisionError
    assert (
        set(threading.enumerate()) <= threads
        and spark.sparkContext.getConf().get(BROADCAST_BLOCK_SIZE_KEY, "4m") == size
    )


def test_lean_driver_runs_when_jvm_memory_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TRIM_COMMAND", "noSuchCommand")
    with runtime.lean_driver(spark):
        assert spark.range(3).count() == 3
