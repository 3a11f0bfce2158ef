"""Approximate and open-ended jobs checked against brute-force results over the same tables."""

from __future__ import annotations

import bisect
import os
from datetime import datetime

import pytest

from mirrorline.plans import changes, specimen
from tests.conftest import duck


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_lag_quantiles_within_rank_error(spark, sf_dir):
    got = {r["op"]: r for r in changes.approx_lag_quantiles(spark, sf_dir).collect()}
    rows = duck(sf_dir).execute(
        "SELECT DISTINCT change_id, op, (epoch_us(received_at) - epoch_us(committed_at)) / 1e6 AS lag "
        "FROM specimen_changes"
    ).fetchall()
    by_op = {}
    for _, op, lag in rows:
        by_op.setdefault(op, []).append(lag)
    assert set(got) == set(by_op)
    for op, values in by_op.items():
        values.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[op][col], q), (op, col)


def test_heavy_hitters_bounds(spark, sf_dir):
    got = {r["id"]: r["approx_changes"] for r in changes.approx_heavy_hitter_specimens(spark, sf_dir).collect()}
    counts = dict(duck(sf_dir).execute(
        "SELECT id, count(DISTINCT change_id) FROM specimen_changes WHERE id IS NOT NULL GROUP BY id"
    ).fetchall())
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, approx in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(approx - counts[k]) <= 0.001 * n


def test_candidate_keys_brute_force(spark, sf_dir):
    got = {(r["table_name"], r["column_name"]) for r in specimen.candidate_keys(spark, sf_dir).collect()}
    con = duck(sf_dir)
    want = set()
    for t in ("specimen", "specimen_changes", "assay_result", "site"):
        for (c,) in con.execute(f"SELECT column_name FROM (DESCRIBE {t})").fetchall():
            n, nn, d = con.execute(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM {t}").fetchone()
            if nn == n and d == n:
                want.add((t, c))
    assert got == want


def test_foreign_key_candidates_brute_force(spark, sf_dir):
    got = {(r["child"], r["parent"]): (r["child_values"], r["contained"]) for r in
           specimen.foreign_key_candidates(spark, sf_dir).collect()}
    cols = ["specimen.id", "specimen.parent_id", "specimen.site_id", "specimen_changes.id",
            "specimen_changes.site_id", "assay_result.specimen_id", "site.site_id"]
    con = duck(sf_dir)
    values = {}
    for c in cols:
        t, col = c.split(".")
        values[c] = {v for (v,) in con.execute(f"SELECT DISTINCT {col} FROM {t} WHERE {col} IS NOT NULL").fetchall()}
    assert len(got) == len(cols) * (len(cols) - 1)
    for child in cols:
        for parent in cols:
            if child != parent:
                assert got[(child, parent)] == (len(values[child]), len(values[child] & values[parent]))


def test_stratified_sample_rows_are_unchanged_and_sized(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    sample = specimen.stratified_specimen_sample(spark, sf)
    rows = sample.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    sizes = dict(duck(sf).execute("SELECT site_id, count(*) FROM specimen GROUP BY site_id").fetchall())
    got = {}
    for r in rows:
        got[r["site_id"]] = got.get(r["site_id"], 0) + 1
    for site, n in sizes.items():
        if n >= 10_000:
            assert abs(got.get(site, 0) - 0.01 * n) <= 0.3 * 0.01 * n
    source = spark.read.parquet(f"{sf}/specimen.parquet")
    original = {r["id"]: tuple(r) for r in source.where(source["id"].isin(ids[:50])).collect()}
    for r in rows[:50]:
        assert tuple(r) == original[r["id"]]
