"""Link documents whose sets of word shingles have a high Jaccard similarity.

Shingles are put in one order, rare ones first.  Two similar documents must share one
of the first few, the prefix.  Where the prefix is estimated to bring many candidates it is lengthened, and as many more
shared prefix shingles are then required before two documents are compared in full.

Equal sets are joined as one.  Groups of near copies are never paired out: each document is first
compared with the most central one that shares a shingle, and only documents that this leaves in different
groups are paired.  That gives the same components as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.components import connected_components
from mirrorline.llm.storage import discard, map_batches, materialize, quoted
from mirrorline.llm.text import WHITESPACE, mix, shingle_sets, slices, texts_of
from mirrorline.sources.files import read_table

_COUNTER_BITS = 18
_MOST_MATCHES = 6
_BROADCAST_IDS = 1_000_000


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each hash range, over all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in slices(batches, "text"):
            for held in shingle_sets(texts_of(batch.column("text")), WHITESPACE, width):
                totals += 0 if held.size == 0 else np.bincount(_ranges(held), minlength=totals.size)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], ["range", "n"])

    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for place, n in map_batches(texts.select("text"), count, "range int, n long").groupBy("range").agg(F.sum("n")).collect():
        counts[place] = n
    return counts


def _ranges(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def choose_matches(counts: np.ndarray, shortest: int, most: int) -> int:
    """How many shared prefix shingles to ask for, given how often each shingle occurs in the order of the set.

    Asking for m takes a prefix of ``shortest + m - 1``.  Candidates that share m of its shingles are at most an m-th
    of all occurrences, and each costs a full comparison.
    """
    total = np.cumsum(counts[: shortest + most - 1])
    matches = np.arange(1, min(most, total.size - shortest + 1) + 1)
    occurrences = total[shortest - 1 + matches - 1]
    return int(matches[np.argmin(occurrences + counts.size * occurrences / matches)])


def _signatures(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Per document: size and digest of its set, how many matches it asks for, and its prefix."""
    shared = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, width))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, first, second, matches, prefixes = [], [], [], [], []
            for held in shingle_sets(texts_of(batch.column("text")), WHITESPACE, width):
                sizes.append(held.size)
                first.append(int(mix(held + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(held ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64)))
                if held.size == 0:
                    matches.append(0)
                    prefixes.append(held.view(np.int64))
                    continue
                common = -(-percent * held.size // 100)
                often = shared.value[_ranges(held)]
                order = np.lexsort((held, often))
                asked = choose_matches(often[order], held.size - common + 1, min(_MOST_MATCHES, common))
                matches.append(asked)
                prefixes.append(held[order[: held.size - common + asked]].view(np.int64))
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())]
            columns += [pa.array(matches, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "digest1", "digest2", "matches", "prefix"])

    return map_batches(texts, sign, "doc long, size long, digest1 long, digest2 long, matches int, prefix array<long>")


def _may_link(percent: int, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether sets whose first common shingle has these places can still share enough."""
    return F.least(size_a - place_a, size_b - place_b) * (100 + percent) >= (size_a + size_b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) that are similar: first by shared prefix shingles, then by whole sets."""
    for c in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc").alias(c), F.col("matches").alias(f"matches_{c}"), F.col("prefix").alias(f"prefix_{c}")), c)
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    pairs = materialize(pairs.where(shared >= F.least("matches_a", "matches_b")).select("a", "b"), "candidates")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidate-ids")
    # A long for each id is 8 MB at most; more ids than that are joined by a shuffle.
    near = texts.join(F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc", "left_semi")
    near = materialize(near, "candidate-texts")
    for c in ("a", "b"):
        pairs = pairs.join(near.select(F.col("doc").alias(c), F.col("text").alias(f"text_{c}")), c)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            for part in slices([batch], "text_b"):
                sides = [shingle_sets(texts_of(part.column(f"text_{c}")), WHITESPACE, width) for c in ("a", "b")]
                common = [np.intersect1d(x, y, assume_unique=True).size for x, y in zip(*sides)]
                similar = [100 * n >= percent * (x.size + y.size - n) for n, x, y in zip(common, *sides)]
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    found = materialize(map_batches(pairs.select("a", "b", "text_a", "text_b"), compare, "a long, b long"), "links")
    discard(near)
    return found


def link_similar(docs: DataFrame, percent: int, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Documents link when they share at least ``percent``
    per cent of the distinct shingles of ``width`` words that both have together; a text of fewer words is one
    shingle.  ``component_id`` is the smallest key that links reach.  Null, empty and blank texts have no
    shingles and link with nothing.  Keys are integers and tell documents apart.
    """
    texts = docs.select(F.col(quoted(key)).cast("long").alias("doc"), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    signed = materialize(_signatures(texts, percent, width), "signatures")
    same = ["size", "digest1", "digest2"]
    classes = materialize(signed.where("size > 0").groupBy(*same).agg(F.min("doc").alias("doc")), "classes")
    sets = materialize(signed.join(classes.select("doc"), "doc", "left_semi").select("doc", "size", "matches", "prefix"), "sets")
    # The first common shingle of a similar pair lies in the shortest prefix of both.
    shortest = F.slice("prefix", 1, (F.size("prefix") - F.col("matches") + 1))
    postings = sets.select("doc", "size", F.posexplode(shortest).alias("place", "shingle"))
    central = F.min(F.struct("place", "doc", "size")).alias("central")
    shared = postings.groupBy("shingle").agg(F.count("*").alias("docs"), central).where("docs > 1").drop("docs")
    postings = materialize(postings.join(shared, "shingle"), "shared-shingles")

    fits = _may_link(percent, F.col("size"), F.col("place"), F.col("central.size"), F.col("central.place"))
    pairs = postings.where((F.col("doc") != F.col("central.doc")) & fits)
    pairs = pairs.select(F.least("doc", "central.doc").alias("a"), F.greatest("doc", "central.doc").alias("b")).distinct()
    links = _verified(pairs, sets, texts, percent, width)

    groups = connected_components(links).withColumnRenamed("node", "doc")
    grouped = postings.drop("central").join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    grouped = materialize(grouped, "grouped-shingles")
    discard(postings)
    apart = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    grouped = grouped.join(apart.select("shingle"), "shingle", "left_semi")
    x, y = grouped.alias("x"), grouped.alias("y")
    fits = _may_link(percent, F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.doc") < F.col("y.doc")) & fits)
    pairs = pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()
    further = _verified(pairs, sets, texts, percent, width)

    components = connected_components(links.unionByName(further)).withColumnRenamed("node", "doc")
    classes = classes.join(components, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component"))
    found = signed.select("doc", *same).join(classes, same, "left")
    return found.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return link_similar(read_table(spark, sf_dir, "documents"), percent=90, width=3)
