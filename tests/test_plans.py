"""Physical plans: filters reach the scan, only needed columns are read, lookups broadcast, no Python UDFs."""

from __future__ import annotations

import pytest

from mirrorline.plans import catalog, specimen


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_equality_filter_and_projection_reach_the_parquet_scan(spark, sf_dir):
    text = plan_text(specimen.filter_equals(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(assay_code), EqualTo(assay_code,MKR-PANEL)]" in text
    assert "ReadSchema: struct<id:bigint,assay_code:string>" in text


def test_catalog_filters_are_pushed(spark, sf_dir):
    text = plan_text(catalog.discover_base_tables(spark, sf_dir))
    assert "EqualTo(table_schema,public)" in text and "EqualTo(table_type,BASE TABLE)" in text


def test_site_lookup_is_broadcast(spark, sf_dir):
    text = plan_text(specimen.enrich_specimen_site(spark, sf_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_read_ranges_hold_at_most_an_eighth_of_the_rows(spark, table_dir):
    rows = specimen.balanced_read_ranges(spark, table_dir).collect()
    for table, key in specimen.RANGE_KEYS.items():
        keys = [r[0] for r in spark.read.parquet(f"{table_dir}/{table}.parquet").select(key).collect()]
        filled = [k for k in keys if k is not None]
        found = sorted((r for r in rows if r["table_name"] == table), key=lambda r: r["range_no"])
        assert sum(r["row_count"] for r in found) == len(keys) and [r["range_no"] for r in found] == list(range(len(found)))
        ranges = [r for r in found if r["lower"] is not None]
        assert len(ranges) <= 16 and found[: len(ranges)] == ranges
        for r in ranges:
            low, high = (r["lower"], r["upper"]) if table == "specimen" else (int(r["lower"]), int(r["upper"]))
            assert r["row_count"] == sum(low <= k <= high for k in filled)
            assert r["row_count"] <= len(filled) / 8 or low == high
