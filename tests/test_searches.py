"""Stored searches and row versions from snapshots."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorline.operators import overlap, snapshots
from mirrorline.operators import tables as tb
from mirrorline.plans import changes
from mirrorline.sources.files import read_table
from mirrorline.workspace import new_namespace


def test_snapshots_fold_into_versions(spark):
    taken = {
        "2025-01-01": [(1, "a"), (2, None), (3, "c")],
        "2025-02-01": [(1, "a"), (2, "b"), (4, None)],
        "2025-03-01": [(1, "a"), (2, "b"), (3, "c"), (4, None)],
        "2025-04-01": [],
    }
    ns = new_namespace(spark, "versions")
    for at, rows in taken.items():
        for _ in range(2):  # the second time changes nothing
            snapshots.add_snapshot(spark.createDataFrame(rows, "id int, v string"), ns, "t", at)
    history = spark.table(tb.ident(ns, "t"))
    month = lambda c: F.month(c).alias(c)
    found = Counter(tuple(r) for r in history.select("id", "v", month("valid_from"), month("valid_to")).collect())
    assert found == Counter([(1, "a", 1, 4), (2, None, 1, 2), (2, "b", 2, 4), (3, "c", 1, 2), (3, "c", 3, 4), (4, None, 2, 4)])
    for at, rows in taken.items():
        assert Counter(tuple(r) for r in snapshots.snapshot_at(history, at).collect()) == Counter(rows)
    with pytest.raises(ValueError, match="newer"):
        snapshots.add_snapshot(spark.createDataFrame([(1, "a")], "id int, v string"), ns, "t", "2025-02-15")


def _ids_by_day(spark, table_dir):
    rows = read_table(spark, table_dir, "specimen_changes").where("id IS NOT NULL")
    days = {}
    for day, key in rows.select(F.to_date("committed_at"), "id").distinct().collect():
        days.setdefault(day, set()).add(key)
    return days


def test_monthly_overlap_is_close_to_exact(spark, table_dir):
    months = {}
    for day, ids in _ids_by_day(spark, table_dir).items():
        months.setdefault(day.replace(day=1), set()).update(ids)
    got = {r.month: r for r in changes.changed_specimen_overlap(spark, table_dir).collect()}
    assert got.keys() == months.keys()
    for month, ids in months.items():
        later = months.get(month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1), set())
        error = 0.05 * len(ids | later)
        for found, exact in zip(got[month][1:], (len(ids), len(ids & later), len(ids - later))):
            assert abs(found - exact) <= error


def test_any_two_spans_compare_from_the_same_sketches(spark, sf_dir):
    days = _ids_by_day(spark, sf_dir)
    sketches = overlap.daily_key_sketches(read_table(spark, sf_dir, "specimen_changes"))
    spans = [("2025-01-10", "2025-03-05"), ("2025-02-20", "2025-08-01")]
    a, b = [set().union(*(v for d, v in days.items() if s <= str(d) <= e)) for s, e in spans]
    found = overlap.overlap_of_spans(sketches, *spans).first()
    for value, exact in zip(found, (len(a), len(a & b), len(a - b))):
        assert abs(value - exact) <= 0.05 * len(a | b)
    nothing = ("1999-01-01", "1999-12-31")
    assert tuple(overlap.overlap_of_spans(sketches, spans[0], nothing).first())[1:] == (0, found[0])
    assert tuple(overlap.overlap_of_spans(sketches, nothing, spans[0]).first()) == (0, 0, 0)
