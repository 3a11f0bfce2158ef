"""Operators on small rows built here, including nulls, repeats and odd names."""

from datetime import datetime

import pytest

from mirrorline.functions import names, types
from mirrorline.operators import changes as ch
from mirrorline.operators.graph import resolve_roots

KV = "id int, v string"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_layer_overlay_last_value_wins_even_null(spark):
    rows = [
        ("a", "1", 1, 1), ("b", "2", 1, 2), ("c", "3", 1, 3),
        ("b", "20", 2, 1), ("c", None, 2, 2), ("d", "4", 3, 1),
    ]
    df = spark.createDataFrame(rows, "key string, value string, layer int, line_no int")
    got = {r["key"]: r["value"] for r in ch.latest_per_key(df, ["key"], ("layer", "line_no")).collect()}
    assert got == {"a": "1", "b": "20", "c": None, "d": "4"}


def _changes(spark, rows):
    schema = "change_id long, op string, committed_at timestamp, id long, v string"
    return spark.createDataFrame(rows, schema)


def test_apply_changes_latest_commit_wins_regardless_of_arrival(spark):
    t0, t1, t2 = datetime(2025, 1, 1), datetime(2025, 1, 2), datetime(2025, 1, 3)
    snapshot = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s3")], "id long, v string")
    feed = _changes(
        spark,
        [
            (12, "U", t2, 1, "late-but-latest"),
            (11, "U", t1, 1, "earlier"),
            (11, "U", t1, 1, "earlier"),  # a replay
            (13, "D", t1, 2, None),
            (14, "I", t0, 9, "new"),
            (15, "U", t1, 3, None),  # nulls in the image are applied
            (16, "U", t1, 3, "tie-broken-by-change-id"),
        ],
    )
    valid, bad = ch.split_bad_changes(ch.drop_replays(feed))
    got = bag(ch.apply_changes(snapshot, valid))
    assert got == sorted([(1, "late-but-latest"), (3, "tie-broken-by-change-id"), (9, "new")], key=repr)
    assert bad.count() == 0


def test_split_bad_changes_reasons(spark):
    t = datetime(2025, 1, 1)
    feed = _changes(spark, [(1, "U", t, None, "x"), (2, "X", t, 5, "y"), (3, None, t, None, "z"), (4, "I", t, 6, "ok")])
    valid, bad = ch.split_bad_changes(feed)
    assert {r["change_id"]: r["reason"] for r in bad.collect()} == {1: "null_key", 2: "unknown_op", 3: "null_key"}
    assert [r["change_id"] for r in valid.collect()] == [4]


def test_history_spans_partition_boundaries(spark):
    t = [datetime(2025, 1, d) for d in range(1, 29)]
    rows = [(i, "U", t[i % 28], 1, str(i)) for i in range(200)] + [(1000 + i, "U", t[i], 2, "x") for i in range(3)]
    feed = _changes(spark, rows)
    got = {r["change_id"]: r["valid_to"] for r in ch.history(feed, partitions=16).collect()}
    ordered = sorted(rows, key=lambda r: (r[3], r[2], r[0]))
    for cur, nxt in zip(ordered, ordered[1:]):
        want = nxt[2] if nxt[3] == cur[3] else None
        assert got[cur[0]] == want
    assert got[ordered[-1][0]] is None


def test_resolve_roots_with_cycle_and_missing_parent(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 7), (9, 5)]
    nodes = spark.createDataFrame(rows, "id long, parent_id long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in resolve_roots(nodes).collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 9: (5, 1),
        6: (None, None), 7: (None, None), 8: (None, None),
    }


def test_name_functions(spark):
    df = spark.createDataFrame([("p", "a.b"), ("a", None), ("nodot", "x")], "s string, t string")
    out = df.select(
        names.qualify_name("s", "t").alias("q"),
        names.strip_qualifier(names.qualify_name("s", "t")).alias("bare"),
        names.strip_qualifier("s").alias("whole"),
    ).collect()
    assert [r["q"] for r in out] == ["p.a.b", None, "nodot.x"]
    assert [r["bare"] for r in out] == ["a.b", None, "x"]
    assert [r["whole"] for r in out] == ["p", "a", "nodot"]


def test_like_is_case_sensitive_and_null_never_matches(spark):
    df = spark.createDataFrame([("public", "T"), ("PUBLIC", "T"), (None, "T")], "s string, t string")
    assert df.where(names.like_all({"s": "public", "t": "%"})).count() == 1


def test_type_mapping(spark):
    df = spark.createDataFrame([("integer",), ("numeric",), ("ARRAY",), ("Integer",), (None,)], "t string")
    got = [r[0] for r in df.select(types.postgres_to_spark_type("t")).collect()]
    assert got == ["int", "decimal(38,18)", None, None, None]
