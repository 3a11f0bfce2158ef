"""Target-table operations: versioned replace, append by position, delete-all, reset, persistence."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

import pytest
from pyspark.sql import functions as F
from mirrorline.operators import tables as tb
from mirrorline.sources.files import read_partitioned, write_partitioned
from mirrorline.workspace import new_namespace, new_run_dir


def test_failed_replace_keeps_previous_version(spark):
    ns = new_namespace(spark, "t")
    tb.replace_table(spark.createDataFrame([(1, "a")], "id int, v string"), ns, "t")
    bad = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception, match="boom"):
        tb.replace_table(bad, ns, "t")
    assert [tuple(r) for r in spark.table(tb.ident(ns, "t")).collect()] == [(1, "a")]


def test_replace_may_read_its_own_target(spark):
    ns = new_namespace(spark, "t")
    tb.replace_table(spark.createDataFrame([(1,), (2,)], "id int"), ns, "t")
    current = spark.table(tb.ident(ns, "t"))
    tb.replace_table(current.select((F.col("id") * 10).alias("id"), F.lit("x").alias("tag")), ns, "t")
    assert sorted(tuple(r) for r in spark.table(tb.ident(ns, "t")).collect()) == [(10, "x"), (20, "x")]


def test_append_by_position_keeps_repeats_and_casts(spark):
    ns = new_namespace(spark, "t")
    tb.replace_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), ns, "t")
    tb.append_rows(spark.createDataFrame([("b", 1), ("a", 1)], "x string, y int").select("y", "x"), ns, "t")
    rows = sorted(tuple(r) for r in spark.table(tb.ident(ns, "t")).collect())
    assert rows == [(1, "a"), (1, "a"), (1, "b")]
    assert spark.table(tb.ident(ns, "t")).schema["id"].dataType.simpleString() == "bigint"


def test_delete_all_keeps_schema_and_reset_empties_namespace(spark):
    ns = new_namespace(spark, "t")
    df = spark.createDataFrame([(1, None)], "id int, note string")
    tb.replace_table(df, ns, "t")
    tb.delete_all_rows(spark, ns, "t")
    kept = spark.table(tb.ident(ns, "t"))
    assert kept.count() == 0 and kept.schema == df.schema
    tb.reset_namespace(spark, ns)
    assert tb.list_tables(spark, ns) == []


def test_partition_values_stay_text(spark):
    path = f"{new_run_dir(spark, 'parts')}/t"
    df = spark.createDataFrame([(1, "007"), (2, "010"), (3, None), (4, ""), (5, "7")], "id long, code string")
    write_partitioned(df, path, ["code"])
    back = read_partitioned(spark, path, df.select("id").schema, ["code"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, "007"), (2, "010"), (3, None), (4, None), (5, "7")]


_SAVE = """
from pyspark.sql import SparkSession
import sys
sys.path.insert(0, {repo!r})
from mirrorline.operators import tables as tb
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {wh!r})
         .config("spark.hadoop.javax.jdo.option.ConnectionURL", "jdbc:derby:;databaseName={ms};create=true")
         .enableHiveSupport().getOrCreate())
{body}
spark.stop()
"""


def test_saved_table_outlives_the_session(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    wh, ms = str(tmp_path / "warehouse"), str(tmp_path / "metastore")
    save = textwrap.dedent("""
        tb.create_namespace(spark, "kept", {loc!r})
        tb.replace_table(spark.createDataFrame([(1, "007"), (2, None)], "site_id int, code string"), "kept", "site")
    """).format(loc=str(tmp_path / "kept.db"))
    read = 'print(sorted(tuple(r) for r in spark.table("kept.site").collect()))'
    env = dict(os.environ)
    for body in (save, read):
        script = _SAVE.format(repo=repo, wh=wh, ms=ms, body=body)
        out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env,
                             cwd=tempfile.mkdtemp(prefix="hive-test-"), timeout=600)
        assert out.returncode == 0, out.stderr[-2000:]
    assert "[(1, '007'), (2, None)]" in out.stdout
