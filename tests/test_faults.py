"""Cases in which rows, columns or answers could get lost without an error."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import profile
from mirrorline.plans import specimen
from mirrorline.sources.files import read_partitioned, write_partitioned
from mirrorline.streaming.changes import DedupeWriter
from mirrorline.workspace import new_run_dir


def test_widely_spread_ids_are_all_counted(spark, monkeypatch):
    ids = [1, 2, 2**53 + 1, 2**60 + 3, 2**61, 2**62 - 1, 2**62, 2**62 + 1, 2**62 + 5]
    monkeypatch.setattr(specimen, "_specimen", lambda *_: spark.createDataFrame([(i,) for i in ids], "id long"))
    rows = specimen.parallel_read_bounds(spark, "").collect()
    assert sum(r["rows"] for r in rows) == len(ids)
    assert all(r["rows"] == sum(r["lower"] <= i < r["upper"] for i in ids) for r in rows)


def test_a_key_may_hold_an_empty_string(spark):
    table = spark.createDataFrame([(c,) for c in ["", *"abcdefghi"]], "code string")
    assert [r["column_name"] for r in profile.unique_non_null_columns(table, "t").collect()] == ["code"]


def test_read_errors_stop_a_streaming_batch(spark):
    sink = new_run_dir(spark, "broken")
    # A damaged sink file, made up for the test: its changes must not count as unseen.
    spark.createDataFrame([("not parquet",)], "t string").write.text(f"{sink}/_commit_day=2025-03-01/_stream_batch=0")
    batch = spark.createDataFrame([(1, datetime(2025, 3, 1))], "change_id long, committed_at timestamp")
    with pytest.raises(Exception, match="(?i)parquet"):
        DedupeWriter(sink)(batch, 1)


def test_large_folders_are_written_by_several_tasks(spark):
    path = new_run_dir(spark, "folders")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 32).select(F.when(F.col("id") < 190_000, "007").otherwise("1").alias("site"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        write_partitioned(rows, path, ["site"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    back = read_partitioned(spark, path, rows.schema, ["site"])
    assert back.where("site = '007'").select(F.input_file_name()).distinct().count() > 8
    assert back.count() == 200_000
