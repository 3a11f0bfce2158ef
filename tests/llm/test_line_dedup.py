from collections import defaultdict

import numpy as np

from mirrorline.llm import line_dedup as lines
from tests.llm.helpers import ASCII_LOWER, ODD_TEXTS

COMMON = [f"Line number {k} occurs in a good many of the documents here" for k in range(4)]


def texts():
    made = {i: "\n".join([f"document {i} has a line of its own that no other document has"] + [f" {c.upper() if i % 2 else c}\t" for k, c in enumerate(COMMON) if i % (k + 1) == 0] + ["short"] * 2) for i in range(20)}
    return made | {100 + i: t for i, t in enumerate(ODD_TEXTS)} | {200 + i: "é" * (39 + i % 2) for i in range(12)}


def plain(docs, min_docs=5):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    held = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                held[key(line)].add(i)
    keeper = {k: max(v) for k, v in held.items() if len(v) >= min_docs}
    return {i: "\n".join(line for line in (t or "").split("\n") if keeper.get(key(line), i) == i) for i, t in docs.items()}


def table(spark, docs):
    return spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, drops string")


def cleaned(docs, index):
    rows = lines.drop_repeated_lines(docs, index).collect()
    assert all(r["n_lines"] - r["n_dropped"] == r["text"].count("\n") + 1 or r["text"] == "" for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_adding_and_removing_documents(spark):
    docs = texts()
    some = {i: t for i, t in docs.items() if i % 3}
    index = lines.build_index(table(spark, some))
    assert cleaned(table(spark, some), index) == plain(some)
    index = lines.add_documents(index, table(spark, {i: t for i, t in docs.items() if i % 3 == 0 or i == 1}))
    assert cleaned(table(spark, docs), index) == plain(docs)
    index = lines.remove_documents(index, table(spark, {i: t for i, t in docs.items() if i > 7}))
    left = {i: t for i, t in docs.items() if i <= 7}
    assert cleaned(table(spark, left), index) == plain(left)


def test_filters_of_any_size_keep_single_lines_from_the_exact_tables(spark, monkeypatch):
    docs = texts()
    monkeypatch.setattr(lines, "_KEYS_IN_SHARD", 2)
    monkeypatch.setattr(lines, "_MOST_FILTER_BYTES", 0)
    monkeypatch.setattr(lines, "_REFERENCES_AT_ONCE", 7)
    index = lines.build_index(table(spark, docs))
    assert index.shards > 1
    repeated = {bytes(r["key"]) for r in index.counts.where("n_docs >= 5").collect()}
    assert {bytes(r["key"]) for r in lines._maybe_repeated(index).collect()} == repeated
    assert cleaned(table(spark, docs), index) == plain(docs)


def test_filters_grow_with_the_index(spark, monkeypatch):
    monkeypatch.setattr(lines, "_KEYS_IN_SHARD", 100)
    made = lambda low, high: {d: "\n".join(f"line {k} is held by five documents and long enough" for k in range(low, high)) for d in range(5)}
    index = lines.build_index(table(spark, {d + 10: t for d, t in made(0, 5).items()}))
    index = lines.add_documents(index, table(spark, made(5, 400)))
    assert index.shards == 4 and index.filters.where("filter is null").isEmpty()
    assert {bytes(r["key"]) for r in lines._maybe_repeated(index).collect()} == {bytes(r["key"]) for r in index.counts.collect()}


def test_empty_table(spark):
    docs = table(spark, {1: "x"}).limit(0)
    assert cleaned(docs, lines.build_index(docs)) == {}


def test_filter_holds_what_was_inserted_and_not_deleted():
    keys = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 63, (3000, 2), np.int64).astype(np.uint64)
    own = lines.CuckooFilter.sized_for(2000)
    assert own.insert(keys[:2000]) and own.contains(keys[:2000]).all() and own.contains(keys[2000:]).mean() < 0.01
    own.delete(keys[:1000])
    own = lines.CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(keys[1000:2000]).all() and own.contains(keys[:1000]).mean() < 0.01
    assert not lines.CuckooFilter(np.zeros((16, 4), np.uint16)).insert(keys)
