"""Drop lines that many documents repeat, from an index that documents can join and leave.

The index keeps exact reference counts: which documents hold a line, how many they
are, and which one keeps it.  Sharded cuckoo filters over the repeated lines stand before
the exact tables, so that the many lines that occur once never reach a join.  Cuckoo
filters allow deletion; removing a document leaves the index as if it had never been added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.joins import join_counted, sent_if_few
from mirrorline.llm.storage import map_batches, materialize, packed, quoted, send_library, unpacked
from mirrorline.llm.text import LOWER, WHITESPACE, mix, slices
from mirrorline.sources.files import read_table

MIN_CHARS = 40
MIN_DOCS = 5

_LOWER_BYTES = LOWER.tobytes()
_SLOTS = 4
_MOST_MOVES = 500
_KEYS_IN_SHARD = 200_000
_MOST_FILTER_BYTES = 32 << 20
_REFERENCES_AT_ONCE = 1_000_000


class CuckooFilter:
    """An approximate set of 16-byte keys: 16-bit fingerprints in two possible buckets of four slots.

    It never misses a key it holds.  ``insert`` returns False when the filter is full.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(keys / (_SLOTS * 0.8)).bit_length())
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys[:, 1] >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = keys[:, 1] & np.uint64(len(self.slots) - 1)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return (self.slots[first] == prints[:, None]).any(1) | (self.slots[second] == prints[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        return all(self._insert(*place) for place in zip(*self._places(keys)))

    def _insert(self, fingerprint: np.uint16, first: np.uint64, second: np.uint64) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.slots[bucket] == 0)
            if free.size:
                self.slots[bucket, free[0]] = fingerprint
                return True
        bucket = second
        for move in range(_MOST_MOVES):
            slot = move % _SLOTS
            fingerprint, self.slots[bucket, slot] = self.slots[bucket, slot], fingerprint
            bucket = self._other(np.array([bucket]), np.array([fingerprint]))[0]
            free = np.flatnonzero(self.slots[bucket] == 0)
            if free.size:
                self.slots[bucket, free[0]] = fingerprint
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted."""
        for fingerprint, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                held = np.flatnonzero(self.slots[bucket] == fingerprint)
                if held.size:
                    self.slots[bucket, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """``references`` (key, doc), ``counts`` (key, n_docs, keeper) and ``filters`` (shard, filter) of repeated lines."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def line_key(line: bytes) -> bytes:
    """What lines are compared by: ASCII white space stripped at both ends, and A-Z lower-cased."""
    return line.strip(WHITESPACE).translate(_LOWER_BYTES)


def _long_keys(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Line number and 128-bit hash of each line that is long enough to be dropped."""
    for number, line in enumerate(text.split(b"\n")):
        if len(line) >= MIN_CHARS:
            key = line_key(line)
            if len(key) >= MIN_CHARS and (key.isascii() or len(key.decode()) >= MIN_CHARS):
                yield number, hashlib.md5(key, usedforsecurity=False).digest()


def _references(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.where(F.col(quoted(text)).isNotNull() & F.col(quoted(key)).isNotNull()).select(
        F.col(quoted(key)).cast("long").alias("doc"), F.col(quoted(text)).cast("binary").alias("text")
    )

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, owners = [], []
            for doc, content in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                own = {k for _, k in _long_keys(content)}
                keys += own
                owners += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())], ["key", "doc"])

    return map_batches(rows, lines, "key binary, doc long")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _as_words(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _update_filters(changes: DataFrame, filters: DataFrame) -> DataFrame:
    """Apply (shard, key, added) to the filters.  Each key comes once, so shards are even.  A shard that got full has a null filter."""
    send_library(changes.sparkSession)

    def update(changed: pa.Table, held: pa.Table) -> pa.Table:
        shard = (changed if changed.num_rows else held).column("shard")[0].as_py()
        added = changed.column("added").to_numpy(zero_copy_only=False).astype(bool)
        keys = _as_words(changed.column("key").combine_chunks()) if changed.num_rows else np.zeros((0, 2), np.uint64)
        content = held.column("filter")[0].as_py() if held.num_rows else CuckooFilter.sized_for(2 * int(added.sum())).to_bytes()
        if content is not None:
            own = CuckooFilter.from_bytes(content)
            own.delete(keys[~added])
            content = own.to_bytes() if own.insert(keys[added]) else None
        return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([content], pa.binary())})

    return changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(update, "shard int, filter binary")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS) -> LineIndex:
    """Index the lines of ``docs``.  Rows that share a key count as one document; those without a key are not counted."""
    references = materialize(_references(docs, key, text), "line-references")
    counts = materialize(_count(references.distinct() if _has_repeats(docs, key) else references), "line-counts")
    return LineIndex(references, counts, *_build_filters(counts, min_docs), min_docs)


def _build_filters(counts: DataFrame, min_docs: int) -> tuple[DataFrame, int]:
    """Filters over all repeated lines, half empty, and how many shards they have."""
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = max(1, -(-repeated.count() // _KEYS_IN_SHARD))
    none = counts.sparkSession.createDataFrame([], "shard int, filter binary")
    return materialize(_update_filters(repeated.select(_shard(shards), "key", F.lit(True).alias("added")), none), "line-filters"), shards


def _has_repeats(docs: DataFrame, key: str) -> bool:
    return not docs.groupBy(quoted(key)).count().where("count > 1").isEmpty()


def _change_index(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """Count the touched keys anew, and move those that crossed the limit in or out of the filters."""
    counted = _count(references.join(touched, "key", "left_semi"))
    before = index.counts.join(touched, "key", "left_semi").select("key", (F.col("n_docs") >= index.min_docs).alias("was"))
    after = counted.select("key", (F.col("n_docs") >= index.min_docs).alias("is"))
    was, now = F.coalesce("was", F.lit(False)), F.coalesce("is", F.lit(False))
    changes = before.join(after, "key", "full").where(was != now).select(_shard(index.shards), "key", now.alias("added"))
    counts = materialize(index.counts.join(touched, "key", "left_anti").unionByName(counted), "line-counts")
    filters, shards = materialize(_update_filters(changes, index.filters), "line-filters"), index.shards
    if not filters.where("filter is null").isEmpty():
        # The lines have outgrown a shard.  That takes about twice as many, so building all filters anew is rare.
        filters, shards = _build_filters(counts, index.min_docs)
    return LineIndex(references, counts, filters, shards, index.min_docs)


def add_documents(index: LineIndex, docs: DataFrame, key: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with further documents; one that it holds already changes nothing."""
    new = _references(docs, key, text).distinct().join(index.references, ["key", "doc"], "left_anti")
    new = materialize(new, "line-references")
    return _change_index(index, index.references.unionByName(new), new.select("key").distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame, key: str = "doc_id") -> LineIndex:
    """The index as if the documents named in ``doc_ids`` had never been added."""
    gone = doc_ids.select(F.col(quoted(key)).cast("long").alias("doc")).distinct()
    touched = materialize(index.references.join(gone, "doc", "left_semi").select("key").distinct(), "line-keys")
    kept = materialize(index.references.join(gone, "doc", "left_anti").select("key", "doc"), "line-references")
    return _change_index(index, kept, touched)


def _maybe_repeated(index: LineIndex) -> DataFrame:
    """The references whose lines pass the filters.

    Filters are sent to all tasks if their measured size allows.  Larger ones go shard by shard to the tasks that hold the shard's references.
    """
    references = index.references.select("key", "doc", _shard(index.shards))
    if (index.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) > _MOST_FILTER_BYTES:
        return _pass_by_shard(index, references)
    spark = index.references.sparkSession
    filters = spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in index.filters.collect()})

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {shard: CuckooFilter.from_bytes(content) for shard, content in filters.value.items()}
        for batch in batches:
            if batch.num_rows:
                keys, shards = _as_words(batch.column("key")), batch.column("shard").to_numpy()
                found = np.zeros(batch.num_rows, bool)
                for shard, known in own.items():
                    at = np.flatnonzero(shards == shard)
                    found[at] = known.contains(keys[at])
                yield batch.filter(pa.array(found)).select(["key", "doc"])

    return map_batches(references, passing, "key binary, doc long")


def _pass_by_shard(index: LineIndex, references: DataFrame) -> DataFrame:
    """The (key, doc, shard) that pass, each met by its own shard's filter.

    A shard with many references, as a very common line brings, is split by document, and each part gets a copy of the filter.
    """
    send_library(references.sparkSession)
    sizes = index.counts.groupBy(_shard(index.shards)).agg(F.ceil(F.sum("n_docs") / _REFERENCES_AT_ONCE).cast("int").alias("parts"))
    filters = materialize(index.filters.join(sizes, "shard"), "sized-filters")
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part")
    parted = references.join(sent_if_few(filters.select("shard", "parts")), "shard").select("shard", part, "key", "doc")
    copies = filters.select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "filter")

    def passing(rows: pa.Table, held: pa.Table) -> pa.Table:
        if rows.num_rows == 0:
            return rows.select(["key", "doc"])
        own = CuckooFilter.from_bytes(held.column("filter")[0].as_py())
        return rows.select(["key", "doc"]).filter(pa.array(own.contains(_as_words(rows.column("key").combine_chunks()))))

    return parted.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(passing, "key binary, doc long")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rewrite ``text`` without the lines that the index says other documents keep, and add n_lines and n_dropped.

    ``n_lines`` counts the lines before dropping.  A null or empty text is one empty line, and
    becomes empty.  All rows and other columns stay; n_lines and n_dropped replace columns of these names.
    """
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    candidates = materialize(_maybe_repeated(index), "line-candidates")
    drops = join_counted(candidates, repeated, "key", "n_docs").where("doc != keeper")
    drops = drops.distinct().groupBy("doc").agg(F.collect_list("key").alias("drops"))
    kept = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    rows = docs.select(packed(kept), F.col(quoted(key)).cast("long").alias("_doc"), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    rows = rows.join(drops, F.col("_doc") == F.col("doc"), "left").select("row", "text", "drops")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, lines, dropped = [], [], []
            for content, keys in zip(batch.column("text").to_pylist(), map(set, batch.column("drops").fill_null([]).to_pylist())):
                lines.append(content.count(b"\n") + 1)
                gone = {n for n, k in _long_keys(content) if k in keys} if keys else ()
                dropped.append(len(gone))
                texts.append(b"\n".join(x for n, x in enumerate(content.split(b"\n")) if n not in gone) if gone else content)
            columns = [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_lines", "n_dropped"])

    schema = rows.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    done = map_batches(rows, rewrite, schema)
    own = dict(zip(kept, unpacked(kept))) | {text: F.col("text").alias(text)}
    return done.select(*[own[c] for c in docs.columns if c in own], "n_lines", "n_dropped")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the lines that five or more documents share, except in the last of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
