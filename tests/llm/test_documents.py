"""Test that each bucket maps to a single partition and that buckets are evenly distributed across tasks."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from assaylake.llm.documents import repartition_by_bucket


def count_buckets_per_task(spark, num_rows: int, rows_per_bucket: int) -> list[int]:
    partitioned_df = repartition_by_bucket(
        spark.range(num_rows), num_rows, rows_per_bucket, "id"
    )
    assignments = (
        partitioned_df.select("bucket", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert sorted(row.bucket for row in assignments) == list(
        range(num_rows // rows_per_bucket)
    )
    return list(Counter(row.task for row in assignments).values())


def test_distributes_buckets_evenly_across_tasks(spark):
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert count_buckets_per_task(spark, 200 * num_tasks, 100) == [2] * num_tasks


def test_large_corpus_uses_more_tasks_than_shuffle_partitions(spark):
    num_tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert count_buckets_per_task(spark, num_tasks << 16, 4096) == [16] * num_tasks
