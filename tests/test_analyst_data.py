"""Released, shredded and clustered copies of specimens."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import shred
from mirrorline.operators.clustering import read_between, read_clustered, write_clustered
from mirrorline.operators.release import coarsen_until_shared
from mirrorline.plans import analyst_data, catalog
from mirrorline.sources.files import read_table
from mirrorline.workspace import new_run_dir
from tests.conftest import assert_matches_sql

# Made up for the test: odd but valid JSON, and text that is not a JSON object.
ODD_JSON = [
    '{"a": 1, "b": {"c": "x", "d": null}, "e/f~": true}',
    '{"a": 12345678901234567890123, "b": {"c": "\\ud83d\\ude00", "d": []}, "e/f~": false}',
    '{"a": 0.1, "b": {"c": "\\ud800"}, "A": "other case"}',
    '{"a": 1e999, "b": {}, "e/f~": null}',
    '{"a": -0.0, "b": {"c": ""}, "": {"": 5}, "e/f~": true}',
    ' {"a": null} ',
    "{}", "", "[1]", "7", '{"a": 1', '{"a": 1, "a": 1}', '{"a": NaN}', '{"b": {"x": 1, "x": 2}}', None,
    '{"deep": ' + "[" * 5000 + "]" * 5000 + "}",
]


def test_shredded_json_can_be_rebuilt(spark):
    rows = spark.createDataFrame(list(enumerate(ODD_JSON)), "a int, attrs string").repartition(3)
    counts = shred.count_fields(rows, "attrs").cache()
    chosen = shred.choose_columns(counts)
    found = {(r.path, r.type): (r.rows, r.own_column) for r in chosen.collect()}
    assert found["/a", "number"] == (5, True) and found["/a", "null"] == (1, True)
    assert found["/b/c", "string"] == (4, True) and found["/e~1f~0", "boolean"] == (3, True)
    assert found["/b", "object"] == (5, False) and found["//", "number"] == (1, False)
    assert found["/A", "string"] == (1, False) and found[None, "unreadable"] == (8, False)
    path = new_run_dir(spark, "shredded")
    shred.shred(rows, "attrs", chosen).write.parquet(path)
    written = spark.read.parquet(path)
    assert written.columns == ["a", "a_2", "b_c", "e_f", "other_fields"]
    for number, text in shred.rebuild(written, "attrs").select("a", "attrs").collect():
        before = ODD_JSON[number]
        if before is None or shred.read_object(before) is None:
            assert text == before
        else:
            assert json.loads(text) == json.loads(before)


def test_attributes_of_specimens_lose_nothing(spark, table_dir):
    got = {(r.path, r.type): r.specimens for r in analyst_data.shred_specimen_attrs(spark, table_dir).collect()}
    want = Counter()

    def walk(above, value):
        for key, inner in value.items():
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(inner), "number")
            want[f"{above}/{key}", kind] += 1
            if kind == "object":
                walk(f"{above}/{key}", inner)

    for (text,) in read_table(spark, table_dir, "specimen").select("attrs").collect():
        try:
            walk("", json.loads(text))
        except ValueError:
            want[None, "unreadable"] += 1
    assert got == dict(want)


def test_release_matches_sql(spark, table_dir):
    assert_matches_sql(
        analyst_data.release_for_research(spark, table_dir), analyst_data.RELEASE_FOR_RESEARCH_SQL, table_dir
    )


def test_rows_are_released_at_the_first_level_that_enough_people_share(spark):
    rows = [("p1", "a", "x"), ("p2", "a", "x"), ("p1", None, "x"), ("p3", None, "x"), ("p4", "b", "x"), ("p4", "b", "x"),
            ("p5", "c", "x"), ("p6", "d", None), (None, "d", None)]
    df = spark.createDataFrame(rows, "who string, fine string, coarse string")
    got = Counter((r.who, r.level) for r in coarsen_until_shared(df, "who", [["fine"], ["coarse"]], 2).collect())
    assert got == {("p1", 0): 2, ("p2", 0): 1, ("p3", 0): 1, ("p4", 1): 2, ("p5", 1): 1}


def test_common_schema_matches_sql(spark, table_dir):
    assert_matches_sql(
        catalog.common_schema_across_databases(spark, table_dir), catalog.COMMON_SCHEMA_ACROSS_DATABASES_SQL, table_dir
    )


def _shares(rows, column, files):
    """Average share of files that can hold the value of a row."""
    ends = defaultdict(list)
    for r in rows:
        ends[r.file_no].append(r[column])
    spans = [(min(v), max(v)) for v in ends.values()]
    return sum(sum(low <= r[column] <= high for low, high in spans) for r in rows) / len(rows) / files


@pytest.mark.parametrize("count", [1, 40, 65, 3000])
def test_clustered_files_are_small_and_narrow(spark, count):
    # The second column follows the first closely, and each value of it fills up to 1 % of the rows.
    df = spark.range(count).select("id", (F.col("id") % 1009).alias("t"), F.concat(F.lit("p"), F.floor(F.col("id") % 1009 / 11)).alias("who"))
    path = new_run_dir(spark, "clustered")
    write_clustered(df, path, "t", "who")
    rows = read_clustered(spark, path).collect()
    assert sorted(r.id for r in rows) == list(range(count))
    sizes = Counter(r.file_no for r in rows)
    assert len(sizes) <= 64 and max(sizes.values()) <= max(1, count / 32)
    if count == 3000:
        assert _shares(rows, "t", len(sizes)) <= 0.25 and _shares(rows, "who", len(sizes)) <= 0.25


def test_filters_on_either_column_open_few_files(spark, sf_dir):
    path = new_run_dir(spark, "clustered")
    specimen = read_table(spark, sf_dir, "specimen")
    write_clustered(specimen, path, "collected_at", "patient_ref")
    files = len(read_clustered(spark, path).inputFiles())

    def files_opened(df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        return plan.collectLeaves().head().metrics().apply("numFiles").value()

    some = specimen.orderBy("id").first()
    for column in ("collected_at", "patient_ref"):
        value = F.lit(some[column])
        found = read_between(spark, path, column, value, value)
        assert found.where(F.col("id") == some.id).count() == 1
        assert found.count() == specimen.where(F.col(column) == value).count()
        assert 0 < files_opened(found) <= files / 4


def test_clustered_copy_of_specimens_is_whole(spark, table_dir):
    placed = analyst_data.cluster_for_two_filters(spark, table_dir).select("id")
    ids = read_table(spark, table_dir, "specimen").select("id")
    assert placed.exceptAll(ids).isEmpty() and ids.exceptAll(placed).isEmpty()


def test_empty_table_can_be_clustered(spark):
    path = new_run_dir(spark, "clustered")
    write_clustered(spark.createDataFrame([], "a int, b string"), path, "a", "b")
    assert read_between(spark, path, "b", F.lit("x"), F.lit("y")).count() == 0
