"""Tests that the number of tasks scales with job size."""

from basketline.session import TASK_ROWS, bounded_tasks

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_partition_count_uses_outermost_job_row_count(spark):
    with bounded_tasks(spark, 50 * TASK_ROWS), bounded_tasks(spark, 20 * TASK_ROWS):
        assert spark.conf.get(PARTITIONS_SETTING) == "50"
    assert spark.conf.get(PARTITIONS_SETTING, None) is None
