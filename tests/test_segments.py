"""Ranges of equal row counts, and replicas whose merges rewrite only what they touch."""

import os

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import ranges
from mirrorline.operators import tables as tb

KEYS = {
    "clustered": [k for c in (0, 10**6, 10**15) for k in range(c, c + 700)] + [-(2**62), 2**62],
    "hot": [5] * 1500 + list(range(-300, 300)) + [7] * 400,
    "one": [3] * 50,
    "few": [1, 2, 3],
    "text": [f"A{k:05d}" for k in range(1500)] + ["", " ", "a", "é", "\U0001f642", "A"] + ["hot"] * 600,
}


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("parts", [1, 8, 40])
def test_ranges_are_balanced_and_cover_each_row_once(spark, name, parts):
    keys = KEYS[name]
    kind = "string" if name == "text" else "long"
    rows = spark.createDataFrame([(k,) for k in [*keys, None, None]], f"`a.b` {kind}")
    found = ranges.balanced_ranges(rows, "a.b", parts)
    assert len(found) < max(2 * parts, 2) and sum(r.rows for r in found) == len(keys)
    for r in found:
        held = [k for k in keys if r.lower <= k <= r.upper]
        assert len(held) == r.rows and {r.lower, r.upper} <= set(held)
        assert r.rows <= max(1, len(keys) // parts) or r.lower == r.upper
    if parts == 8:
        read = ranges.read_by_ranges(rows, "a.b", found).groupBy("range_no").count().collect()
        assert {r[0]: r[1] for r in read} == {i: r.rows for i, r in enumerate(found)} | {len(found): 2}
        numbers = rows.select(ranges.range_number(F.col("`a.b`"), [r.lower for r in found[1:]]).alias("n")).groupBy("n").count().collect()
        assert {r[0]: r[1] for r in numbers} == {i: r.rows for i, r in enumerate(found)} | {None: 2}


def test_ranges_of_counted_keys_and_of_nothing(spark):
    counted = spark.createDataFrame([(k, 10) for k in range(80)], "k int, n int")
    assert [r.rows for r in ranges.balanced_ranges(counted, "k", 8, "n")] == [100] * 8
    assert ranges.balanced_ranges(counted.limit(0), "k", 8) == []


def files(spark, namespace):
    version = tb.current_version_table(spark, namespace, "t")
    return {r[0] for r in spark.table(tb.ident(namespace, version)).select("_metadata.file_path").distinct().collect()}
