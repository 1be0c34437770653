"""Runtime utilities for shared scratch storage, reliable checkpoints and concurrent Spark actions."""

import functools
import math
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.sources.folder import Folder

T = TypeVar("T")

# Rows per task for sorting or buffering: target the minimum until all cores are in use, then grow to the maximum.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000
# A task that writes to more partition directories than this falls back to sorting its remaining rows.
OPEN_FILES = 12
# Broadcast blocks under half the JVM's minimum heap region size are collected as ordinary short-lived objects.
SMALL_BROADCAST_PIECE = "256k"
# Driver heap polling interval, and the fraction of the maximum heap size above which GC is triggered.
# Garbage fills newly allocated heap at hundreds of MB per second, so slower polling increases memory usage.
HEAP_WATCH_SECONDS, HEAP_SHARE = 0.05, 0.5
# Cooldown before collecting a heap that is over the threshold but not growing, as a multiple of the last GC duration.
HEAP_REST = 50
# Interval and JVM diagnostic command for returning freed native memory to the operating system.
TRIM_SECONDS = 1.0
TRIM_COMMAND = "systemTrimNativeHeap"

_split_size_lock = threading.Lock()
_previous_split_sizes: list[str] = []


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="epipanel-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir().name


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/epipanel/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory for large temporary files and delete it on exit."""
    path = new_scratch_dir(spark, label)
    fs, hadoop_path = Folder(spark, path).locate()
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If contexts overlap, the one that changed the value restores it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of waiting for GC."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size. If contexts overlap, the last to exit restores the original size.

    The driver allocates a full block, 4 MB by default, even for a tiny broadcast, and every stage creates a broadcast.
    Over thousands of short stages, the resulting garbage grows the heap to several times the size of its live data.
    """
    # This is a SparkContext setting, so it cannot be changed through the session's ``conf``.
    conf = spark.sparkContext._conf
    key = "spark.broadcast.blockSize"
    with _split_size_lock:
        _previous_split_sizes.append(conf.get(key, "4m"))
        conf.set(key, SMALL_BROADCAST_PIECE)
    try:
        yield
    finally:
        with _split_size_lock:
            conf.set(key, _previous_split_sizes.pop())


def _get_native_heap_trimmer(spark: SparkSession) -> Callable[[], None]:
    """Return a callable that runs ``jcmd System.trim_native_heap`` on the driver. It is a no-op on unsupported JVMs."""
    java = spark._jvm.java
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The server's implementation class is not exported, so Py4J can only call its methods through the interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        java.lang.Object, invoke_method.getParameterCount()
    )
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = TRIM_COMMAND

    def trim() -> None:
        with suppress(Py4JJavaError):
            invoke_method.invoke(mbean_server, arguments)

    return trim


@contextmanager
def lean_driver(spark: SparkSession) -> Iterator[None]:
    """Reduce driver memory usage across many stages by using small broadcast blocks and releasing unused memory.

    Under sustained allocation, the JVM grows its heap to the maximum even with little live data. A full GC shrinks the
    heap and lets Spark clean up broadcasts and shuffles from completed stages. Spark's own periodic GC runs every
    30 minutes, and that interval cannot be changed in a running session.

    Off heap, the C allocator retains hundreds of MB freed by the JVM's many threads, which heap limits do not bound and
    GC does not release. This memory is trimmed periodically inside the context, and again on exit for subsequent work.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    trim = _get_native_heap_trimmer(spark)
    stopped = threading.Event()
    gc_threshold = HEAP_SHARE * runtime.maxMemory()

    def monitor_heap() -> None:
        size_after_gc = 0
        cooldown_end = 0.0
        last_trim_time = time.monotonic()
        while not stopped.wait(HEAP_WATCH_SECONDS):
            heap_size = runtime.totalMemory()
            poll_time = time.monotonic()
            if heap_size > gc_threshold and (
                heap_size > size_after_gc or poll_time > cooldown_end
            ):
                runtime.gc()
                size_after_gc = runtime.totalMemory()
                cooldown_end = poll_time + HEAP_REST * (time.monotonic() - poll_time)
            if poll_time > last_trim_time + TRIM_SECONDS:
                trim()
                last_trim_time = time.monotonic()
        trim()

    with small_broadcasts(spark), ThreadPoolExecutor(max_workers=1) as pool:
        monitor_future = pool.submit(monitor_heap)
        try:
            yield
        finally:
            stopped.set()
    monitor_future.result()


def create_concurrent_writer_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config plus concurrent output writers, so writes to few partitions skip the sort.

    A separate session is required because a write fails if the setting changes between planning and execution.
    """
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(key, value)
    writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    return writer_session


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory.

    All downstream reads see the same values, even for random IDs and floating-point sums, and losing
    an executor causes a re-read rather than a recomputation.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the checkpointed DataFrame with its row count."""
    checkpointed_df = materialize(rows)
    return checkpointed_df, checkpointed_df.count()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Stages from one step can use cores that another leaves idle. All steps finish before the first
    failure is raised, and each inherits the caller's job group, so cancelling that group cancels them all.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps per-task memory bounded for the row count ``rows``.

    Adaptive query execution sizes tasks by compressed bytes, which understates highly compressible data.
    """
    return max(
        min(math.ceil(rows / MIN_TASK_ROWS), cores(spark)),
        math.ceil(rows / MAX_TASK_ROWS),
        1,
    )


def repartition_small_scan(df: DataFrame, min_partitions: int = 8) -> DataFrame:
    """Repartition a small file or checkpoint scan before expensive per-row work. Large scans are returned unchanged."""
    return (
        df.repartition(min_partitions, *df.columns)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as fitted coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
