"""Published tables whose public name takes SQL statements that write."""

import os

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import tables as tb
from mirrorline.workspace import new_namespace


def test_statements_on_the_public_name_and_later_replacements(spark):
    ns = new_namespace(spark, "by_sql")
    first = tb.replace_table(spark.range(5).withColumn("v", F.lit("first")), ns, "t", sql_writes=True)
    name = tb.ident(ns, "t")
    spark.sql(f"TRUNCATE TABLE {name}")
    assert spark.table(name).count() == 0
    spark.sql(f"INSERT INTO {name} VALUES (1, 'by hand'), (2, NULL)")
    assert {tuple(r) for r in spark.table(name).collect()} == {(1, "by hand"), (2, None)}
    held = spark.table(name)
    second = tb.replace_table(spark.table(name).withColumn("v", F.lit("second")), ns, "t")
    assert [r["v"] for r in spark.table(name).collect()] == ["second"] * 2 and held.where("v = 'by hand'").count() == 1
    tb.append_rows(spark.createDataFrame([(3, "more")], "id long, v string"), ns, "t")
    spark.sql(f"INSERT INTO {name} VALUES (4, 'and more')")
    assert spark.table(name).count() == 4
    tb.replace_table(spark.range(3).withColumn("w", F.lit(1.5)), ns, "t")
    assert spark.table(name).columns == ["id", "w"] and spark.table(name).count() == 3
    spark.sql(f"INSERT INTO {name} VALUES (9, 0.5)")
    assert spark.table(name).count() == 4
    for path in (first, second):
        assert os.path.isdir(path.removeprefix("file:"))
    tb.delete_all_rows(spark, ns, "t")
    assert spark.table(name).count() == 0 and tb.list_tables(spark, ns) == ["t"]
    tb.drop_table(spark, ns, "t")
    assert tb.list_tables(spark, ns) == [] and os.path.isdir(second.removeprefix("file:"))


def test_a_view_becomes_a_table_and_a_bucketed_one_is_refused(spark):
    ns = new_namespace(spark, "by_sql")
    tb.replace_table(spark.range(5), ns, "t")
    tb.replace_table(spark.range(6), ns, "t", sql_writes=True)
    spark.sql(f"INSERT INTO {tb.ident(ns, 't')} VALUES (7)")
    assert spark.table(tb.ident(ns, "t")).count() == 7
    with pytest.raises(ValueError, match="bucketed"):
        tb.replace_table(spark.range(5), ns, "t", bucket_by=["id"], sql_writes=True)
    tb.replace_table(spark.range(5), ns, "t", bucket_by=["id"], buckets=2)
    assert spark.table(tb.ident(ns, "t")).count() == 5 and tb.bucket_columns(spark, ns, "t") == ["id"]
