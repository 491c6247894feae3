"""Helpers for counting shuffled rows, with broadcasts disabled so small tables are planned like large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import joins
from assaylake.session import configure


def disable_broadcasts(spark: SparkSession, monkeypatch) -> SparkSession:
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0, raising=False)
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by all shuffles containing ``column``, including in cached plans."""

    def count_shuffle_records(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        if node_name == "InMemoryTableScan":
            return count_shuffle_records(node.relation().cachedPlan())
        shuffles_column = (
            node_name == "Exchange" and column in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
