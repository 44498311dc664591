"""Per-record operators on made-up rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logtide.operators.transforms import map_table_values, peek, repartition_by_key


def test_peek_passes_records_and_reports_metrics(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, name string")
    out, obs = peek(df, "names", F.count(F.lit(1)).alias("records"), F.count("name").alias("named"))
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3]
    assert obs.get == {"records": 3, "named": 2}


def test_map_table_values_keeps_keys(spark):
    t = spark.createDataFrame([("FR", 2), ("DE", 5)], "nationality string, user_count long")
    got = {r[0]: r[1] for r in map_table_values(t, "user_count", lambda c: c * 10).collect()}
    assert got == {"FR": 20, "DE": 50}


def test_scale_settings_size_tasks_by_input():
    from logtide.session import scale_settings

    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    small = scale_settings(10 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_each_output_partition_is_one_task(spark):
    rows = spark.range(300).select(F.col("id").cast("string").alias("key"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    dealt = repartition_by_key(rows, 3).select("out_partition", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(dealt) == 3 and all(r["out_partition"] == r["task"] for r in dealt)


def test_large_output_partitions_are_runs_of_tasks_in_offset_order(spark):
    rows = spark.range(3_000).select(
        (F.col("id") % 50).cast("string").alias("key"), F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), (F.col("id") + 7).alias("offset")
    )
    dealt = repartition_by_key(rows, 3, most=100).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["offset"] for r in dealt) == list(range(7, 3_007))
    assert [r["out_partition"] for r in dealt] == sorted(r["out_partition"] for r in dealt)
    for place in {(r["out_partition"], r["partition"]) for r in dealt}:
        offsets = [r["offset"] for r in dealt if (r["out_partition"], r["partition"]) == place]
        assert offsets == sorted(offsets)
    assert max(Counter(r["task"] for r in dealt).values()) < 200
