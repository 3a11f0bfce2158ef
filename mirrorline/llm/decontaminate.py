"""Find documents that repeat passages of a benchmark, by a prefix-filtered set join.

Every run of ten words of a benchmark item is a window.  Its word shingles are ordered
by how rare they are in the corpus.  A text that holds the window must hold its rarest
shingle, so that shingle alone is joined; its place in the window says where in the
document the window would have to lie.  Only runs that fit there are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, materialize, packed, quoted, unpacked
from mirrorline.llm.text import LOWER, NOT_ALPHANUMERIC, Shingles, Texts, Words, runs, shingles, slices, split_words, texts_of
from mirrorline.sources.files import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
_BLOCK_BYTES = 8 << 20


class WindowIndex:
    """Windows of benchmark items by their rarest shingle."""

    def __init__(self, items: list[tuple[str, str]], width: int = WINDOW_WORDS):
        column = pa.array([text.encode() for _, text in items], pa.binary())
        texts = texts_of(column)
        words = split_words(texts, NOT_ALPHANUMERIC)
        windows = shingles(words, width)
        last = np.searchsorted(words.text, windows.text, side="right")
        self._windows: dict[bytes, set[str]] = defaultdict(set)
        self._sizes: dict[bytes, int] = {}
        for text, first, end in zip(windows.text, windows.word, np.minimum(windows.word + width, last)):
            window = joined_words(texts, words, first, end)
            self._windows[window].add(items[text][0])
            self._sizes[window] = int(end - first)
        # The distinct windows once more, as short texts of their own.
        own = texts_of(pa.array(list(self._windows), pa.binary()))
        own_words = split_words(own, NOT_ALPHANUMERIC)
        parts = shingles(own_words, SHINGLE_WORDS)
        self._first_word = np.searchsorted(own_words.text, np.arange(len(self._windows)))
        self._parts = parts
        self.vocabulary = np.unique(parts.hash)
        #: Lengths of the shingles; windows of fewer words are shingles of their own.
        self.lengths = sorted({min(SHINGLE_WORDS, n) for n in self._sizes.values()})

    def select_rarest(self, counts: np.ndarray) -> dict[int, list[tuple[int, int, bytes, tuple[str, ...]]]]:
        """For each joined shingle the windows it stands for: (words before it, size, window, items)."""
        often = counts[np.searchsorted(self.vocabulary, self._parts.hash)]
        order = np.lexsort((self._parts.hash, often, self._parts.text))
        first = np.concatenate(([True], np.diff(self._parts.text[order]) > 0)) if order.size else np.zeros(0, bool)
        chosen: dict[int, list[tuple[int, int, bytes, tuple[str, ...]]]] = defaultdict(list)
        names = list(self._windows)
        for k in order[first]:
            number = self._parts.text[k]
            window = names[number]
            offset = int(self._parts.word[k] - self._first_word[number])
            chosen[int(self._parts.hash[k])].append((offset, self._sizes[window], window, tuple(self._windows[window])))
        return dict(chosen)


def joined_words(texts: Texts, words: Words, first: int, end: int) -> bytes:
    """Words ``first`` to ``end`` in lower case with a space between them."""
    low = words.start[first]
    part = LOWER[texts.data[low : words.end[end - 1]]].tobytes()
    return b" ".join(part[a - low : b - low] for a, b in zip(words.start[first:end].tolist(), words.end[first:end].tolist()))


def _parts(words: Words, lengths: list[int]) -> Shingles:
    found = [runs(words, n) for n in lengths] or [runs(words, SHINGLE_WORDS)]
    return found[0] if len(found) == 1 else Shingles(*map(np.concatenate, zip(*found)))


def _positions(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` are in the sorted ``known``: their indices, and those of what they equal."""
    at = np.searchsorted(known, values)
    at[at == known.size] = 0
    found = np.flatnonzero(known[at] == values) if known.size else np.zeros(0, np.int64)
    return found, at[found]


def _count_shingles(texts: DataFrame, vocabulary: np.ndarray, lengths: list[int]) -> np.ndarray:
    """How often each shingle of the vocabulary occurs in all documents."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shared.value.size, np.int64)
        for batch in slices(batches, "text"):
            parts = _parts(split_words(texts_of(batch.column("text")), NOT_ALPHANUMERIC), lengths)
            totals += np.bincount(_positions(parts.hash, shared.value)[1], minlength=totals.size)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["shingle", "n"])

    counts = np.zeros(vocabulary.size, np.int64)
    for shingle, n in map_batches(texts.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect():
        counts[shingle] = n
    return counts


def _match_block(rows: DataFrame, items: list[tuple[str, str]], window_words: int) -> DataFrame:
    """Add n_words, the runs of words that lie in occurring windows, and the items these come from."""
    index = WindowIndex(items, window_words)
    chosen = index.select_rarest(_count_shingles(rows, index.vocabulary, index.lengths))
    lengths = index.lengths
    shared = rows.sparkSession.sparkContext.broadcast((np.array(sorted(chosen), np.uint64), chosen))

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, windows = shared.value
        for batch in slices(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = split_words(texts, NOT_ALPHANUMERIC)
            bounds = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
            found: dict[int, tuple[set[tuple[int, int]], set[str]]] = defaultdict(lambda: (set(), set()))
            if known.size:
                parts = _parts(words, lengths)
                for k in _positions(parts.hash, known)[0]:
                    text, word = int(parts.text[k]), int(parts.word[k])
                    for offset, size, window, names in windows[int(parts.hash[k])]:
                        first = word - offset
                        if first >= bounds[text] and first + size <= bounds[text + 1] and joined_words(texts, words, first, first + size) == window:
                            found[text][0].add((first - int(bounds[text]), size))
                            found[text][1].update(names)
            none = (set(), set())
            spans = [_merged(found.get(i, none)[0]) for i in range(batch.num_rows)]
            names = [sorted(found.get(i, none)[1]) for i in range(batch.num_rows)]
            columns = [batch.column("row"), pa.array(np.diff(bounds)), pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "hits", "items"])

    schema = rows.select("row", F.expr("0L n_words"), F.expr("array(struct(0L start, 0L length)) hits"), F.expr("array('') items")).schema
    return map_batches(rows, match, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _merged(spans: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of (start, length) as the fewest runs that cover the same words."""
    runs: list[dict[str, int]] = []
    for start, length in sorted(spans):
        if runs and start <= runs[-1]["start"] + runs[-1]["length"]:
            runs[-1]["length"] = max(runs[-1]["length"], start + length - runs[-1]["start"])
        else:
            runs.append({"start": start, "length": length})
    return runs


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                            window_words: int = WINDOW_WORDS, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Replace the text of every document by n_words, ``hits`` and ``items``.

    ``hits`` are (start, length) of the runs of words that lie inside occurring windows,
    and ``items`` the ids, as sorted strings, of the benchmark items that these windows belong to.  An item
    of fewer words than a window is one window; a null or wordless item has none.  Null texts
    have no words.  All rows stay, with their other columns, except those named like a new one.

    The benchmark is taken in blocks of about ``block_bytes``, so what each task gets is
    bounded; every block is compared with all documents.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "hits", "items")]
    rows = docs.select(packed(kept), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    items = benchmark.select(F.coalesce(F.col(quoted(item)).cast("string"), F.lit("")).alias("item"), F.col(quoted(item_text)).alias("text")).dropna()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    if blocks == 1:
        return _match_block(rows, [tuple(r) for r in items.collect()], window_words).select(*unpacked(kept), "n_words", "hits", "items")
    # Rows are told apart by their place, which each pass over the written table finds the same.
    rows = materialize(rows.withColumn("row", F.struct("row", F.monotonically_increasing_id().alias("place"))), "passage-texts")
    found = [_match_block(rows, [tuple(r) for r in items.where(block == b).collect()], window_words) for b in range(blocks)]
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    merged = merged.groupBy(F.col("row.place")).agg(
        F.first("row.row").alias("row"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items")
    )
    return merged.select(*unpacked(kept), "n_words", _merge_runs("hits"), F.array_sort(F.array_distinct("items")).alias("items"))


def _merge_runs(hits: str):
    """As ``_merged``, for runs that came from several blocks."""
    end = lambda r: r["start"] + r["length"]
    longer = lambda done, r: F.struct(
        F.element_at(done, -1)["start"].alias("start"), (F.greatest(end(F.element_at(done, -1)), end(r)) - F.element_at(done, -1)["start"]).alias("length")
    )
    none = F.expr("cast(array() as array<struct<start: bigint, length: bigint>>)")
    add = lambda done, r: F.when(
        (F.size(done) > 0) & (r["start"] <= end(F.try_element_at(done, F.lit(-1)))), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer(done, r)))
    ).otherwise(F.concat(done, F.array(r)))
    return F.aggregate(F.array_sort(hits), none, add).alias("hits")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item, and the items concerned."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
