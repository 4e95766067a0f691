"""The Spark session, and the shared scratch space where jobs cut their lineage."""

import math
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Tuning knobs and their defaults. Override one with ``--conf spark.oxywarn.<name>=<value>``.
DEFAULT_SETTINGS = {
    "heavyGroupRows": 200_000,
    "pieceRows": 50_000,
    "taskRows": 750_000,
    "broadcastValues": 4_000_000,
    "concurrentJobs": 8,
    "boostingCells": 2_000_000,
    "cachedFitRows": 1_000_000,
    "heldForestRows": 100_000,
    "branchCells": 2_000_000,
}

# Readings compress so well that a row group of the default size would be too much for one task.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "200000"}

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The one size under which Spark does not measure an Arrow batch again after each of its rows.
_UNLIMITED_BYTES = f"{2**31 - 1}b"

_scratch_folder = ContextVar("scratch_folder", default=f"oxywarn-{uuid.uuid4().hex}")

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str, master: str | None = None, **conf: str
) -> SparkSession:
    """Start a session suited to the jobs; ``conf`` adds to or overrides its settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Case files are small and tables compress well, so bytes understate a split's work.
            "spark.sql.files.openCostInBytes": "256k",
            # One job generates more classes than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """The session's value of one of ``SETTINGS``."""
    return int(spark.conf.get(f"spark.oxywarn.{name}", str(DEFAULT_SETTINGS[name])))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Whole waves of tasks that hold ``spark.oxywarn.taskRows`` each; ``None`` if one would do.

    Spark sizes a shuffle by a fixed count and by compressed bytes, and neither bounds the memory
    that sorting its rows takes.
    """
    needed = n_rows / get_setting(spark, "taskRows")
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(needed / cores) if needed > 1 else None


def repartition_if_needed(
    rows: DataFrame, n_tasks: int | None, *keys: Column | str
) -> DataFrame:
    """``rows`` spread by ``keys`` over the ``tasks_for`` them, unless that is left to Spark."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


def limit_batches_by_rows(spark: SparkSession) -> None:
    """Bound the batches sent to Python by their rows alone, unless the session names a size.

    That bounds rows of numbers just as well, and halves the time that it takes to send them.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _UNLIMITED_BYTES)


def limit_batches_by_bytes(spark: SparkSession, n_bytes: int) -> None:
    """Bound those batches by size too, unless the session names one. Outlasts ``batch_by_rows``."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) in (None, _UNLIMITED_BYTES):
        spark.conf.set(_BATCH_BYTES_KEY, n_bytes)


def release_heap(spark: SparkSession) -> None:
    """Ask idle executors to return the heap that earlier jobs grew and no longer use.

    Java keeps it until a full collection, which leaves Python workers that much less memory.
    """
    n_executors = len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos())
    collection = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(n_executors, numPartitions=n_executors).select(collection).collect()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, which is also made Spark's checkpoint folder.

    A cluster must name it in ``spark.checkpoint.dir``. Only a single-machine session may leave
    the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not folder and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="oxywarn-"))
    return folder or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside this run's own part of the shared folder."""
    name = f"{label}-{uuid.uuid4().hex}"
    return filesystem.join(ensure_checkpoint_folder(spark), _scratch_folder.get(), name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Give the block a new scratch folder, and remove that folder when the block ends.

    DataFrames built inside may read from it, so write whatever should last before leaving.
    """
    name = f"oxywarn-{uuid.uuid4().hex}"
    own_folder = filesystem.join(ensure_checkpoint_folder(spark), name)
    outer = _scratch_folder.set(name)
    try:
        yield
    finally:
        _scratch_folder.reset(outer)
        filesystem.delete(spark, own_folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a scan of it.

    Unlike a cache, the table outlives any executor, and later readers get column pruning, filter
    pushdown and true size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of ``action`` for several items at once; results keep their order."""
    with ThreadPoolExecutor(get_setting(spark, "concurrentJobs")) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Run a method once per object and arguments. Concurrent callers wait for the first."""

    @wraps(method)
    def shared(self: object, *arguments: Hashable) -> Result:
        calls = vars(self).setdefault(f"_{method.__name__}_calls", {})
        lock, results = calls.setdefault(arguments, (Lock(), []))
        with lock:
            if not results:
                results.append(method(self, *arguments))
        return results[0]

    return shared
