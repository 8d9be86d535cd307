"""Tests that each task merges a bounded number of top-k list entries."""

from pyspark.sql.functions import spark_partition_id

from playrank.operators import retrieval


def test_merge_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "ENTRIES_PER_MERGE", 100)
    columns = (
        "id DIV 2 AS user_id",
        "array(id) AS recommendations",
        "array(double(id)) AS scores",
    )
    merged_df = retrieval.merge_top_k(spark.range(2_000).selectExpr(*columns), 1, 2_000)
    rows = merged_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (user_id, [2 * user_id + 1]) for user_id in range(1_000)
    ]
    assert len({row.task for row in rows}) == 20
