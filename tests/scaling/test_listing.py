"""Partition discovery uses a bounded number of tasks for tables partitioned by project."""


def test_partition_discovery_parallelism_is_bounded(spark):
    parallelism = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    )
    assert parallelism <= max(4 * spark.sparkContext.defaultParallelism, 64)
