"""Size estimation and partition tuning."""

from pyspark.sql import Column, DataFrame

from tarnhouse.session import AtLeast, shuffle_partitions

_FILE_BYTES_PER_TASK = 4 * 2**20


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer estimates its size from those of the files read; after a join it errs upwards.
    """
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count, which AQE won't coalesce."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return rows.repartition(num_partitions, *keys)


def repartition_for_grouping(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before an aggregation whose keys are nearly unique.

    Partial aggregation would hold each input split in memory without reducing it. For a large
    table, the partition count scales with the input file size, so task size stays bounded.
    """
    spark = rows.sparkSession
    num_partitions = file_bytes(rows) // _FILE_BYTES_PER_TASK
    if num_partitions > min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def file_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files in bytes, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def get_shuffle_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings for ``preferring`` that scale the shuffle partition count with input size.

    AQE coalesces small partitions but never splits those of an aggregation, so with a fixed
    partition count each task would hold a fixed fraction of all keys.
    """
    num_partitions = file_bytes(rows) // _FILE_BYTES_PER_TASK
    if num_partitions <= shuffle_partitions(rows.sparkSession):
        return {}
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": AtLeast(
            num_partitions
        )
    }
