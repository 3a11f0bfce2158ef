import gzip
import io

import pytest
from pyspark.sql import functions as F

from mirrorline.llm import warc
from mirrorline.workspace import new_run_dir


def test_archives_read_back_from_any_split(spark):
    # Made-up pages; one of them holds what looks like an archive itself.
    large = "x" * 700 + "é" * 400
    pages = [(1, "http://a.example/ b\r\nc", large), (2, None, large), (3, "u", large), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\nWARC/1.1 " * 90), (9, "ü", "<p>" * 50000)]
    records = spark.createDataFrame(pages, "number long, url string, payload string").withColumn("record_id", F.concat(F.lit("urn:p:"), "number"))
    archives = warc.write_archives(records.repartition(2), new_run_dir(spark, "test"), archive_bytes=2000)
    for split in (97, 1000, 1 << 20):
        found = {r["record_id"]: r for r in warc.read_archives(archives, split_bytes=split).collect()}
        assert len(found) == len(pages)
        for number, _, payload in pages:
            row, content = found[f"urn:p:{number}"], (payload or "").encode()
            assert row["payload_bytes"] == len(content)
            assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:p:3") if number in (1, 2) else ("response", None))
            assert row["payload"] is None if number in (1, 2) else bytes(row["payload"]) == content
        assert found["urn:p:1"]["url"] == "http://a.example/%20b%0D%0Ac" and found["urn:p:2"]["url"] is None and found["urn:p:9"]["url"] == "ü"
    assert warc.read_archives(warc.write_archives(records.limit(0), new_run_dir(spark, "test"))).collect() == []


def test_every_payload_can_be_read_back_although_ids_repeat(spark):
    texts = {name: name * 2000 for name in "abc"}  # made-up payloads
    rows = [(5, "a"), (9, "a"), (5, "b"), (5, "c"), (5, "c"), (7, "c"), (7, "b"), (9, "a")]
    records = spark.createDataFrame([(f"urn:p:{n}", n, None, texts[t]) for n, t in rows], "record_id string, number long, url string, payload string")
    found = warc.read_archives(warc.write_archives(records, new_run_dir(spark, "test"))).collect()
    held = {(r["record_id"], r["payload_digest"]): bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"}
    assert set(held.values()) == set(texts.values())
    read = sorted((int(r["record_id"][6:]), held[r["refers_to"] or r["record_id"], r["payload_digest"]][0]) for r in found)
    assert read == sorted(rows)
    assert sorted((r["record_id"], r["refers_to"]) for r in found if r["refers_to"]) == [("urn:p:5", "urn:p:7")] * 3 + [("urn:p:5", "urn:p:9")]


def test_magic_numbers_that_open_no_record_are_passed_over():
    digest = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    record = warc.encode_record("urn:a", None, b"", digest, None, "2024-01-01T00:00:00Z")
    content = b"\x1f\x8b\x08 noise " + gzip.compress(b"not a record") + record + b"\x1f\x8b\x08" + record
    assert [r.record_id for r in warc.records_in_range(io.BytesIO(content), 0, len(content))] == ["urn:a"] * 2
    with pytest.raises(EOFError):
        list(warc.records_in_range(io.BytesIO(record[:-9]), 0, 5))
