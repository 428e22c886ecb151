"""Create a Spark session and run independent jobs in it concurrently."""

import os
import re
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression would take longer than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, the default 200 shuffle tasks and one listing task per directory only add overhead.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(os.cpu_count()),
}


class AtMost(str):
    """An upper bound on a byte size. ``preferring`` also overrides a larger session value."""


class AtLeast(str):
    """A lower bound on an integer. ``preferring`` also overrides a smaller session value."""


# Sorting or grouping a row takes about 30x its Parquet size, so these stages read smaller splits
# than Spark's default. The number of small files that fit in one split stays the same.
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": AtMost("8m"),
    "spark.sql.files.openCostInBytes": AtMost("256k"),
}
SMALL_TASKS = SMALL_SPLITS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": AtMost("16m")
}

_override_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tarnhouse").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A session that runs in a single process and names none is set up with a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
    return sc.getCheckpointDir()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    ``AtMost`` and ``AtLeast`` also override a session value that violates the bound. Contexts may
    overlap across threads; a setting is restored when the last context using it exits.
    """
    acquired_keys = []
    with _override_lock:
        for key, value in settings.items():
            current = spark.conf.get(key, None)
            should_override = not current or _violates_bound(spark, current, value)
            if should_override:
                spark.conf.set(key, str(value))
            if should_override or _override_ref_counts[spark, key]:
                _original_settings.setdefault((spark, key), current)
                _override_ref_counts[spark, key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _override_lock:
            for key in acquired_keys:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    if original := _original_settings.pop((spark, key)):
                        spark.conf.set(key, original)
                    else:
                        spark.conf.unset(key)


def _violates_bound(spark: SparkSession, current: str, bound: str) -> bool:
    if isinstance(bound, AtMost):
        to_bytes = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes
        return to_bytes(current) > to_bytes(str(bound))
    return isinstance(bound, AtLeast) and int(current) < int(bound)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for a few items concurrently, so straggler tasks don't leave the cluster idle.

    Jobs inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
