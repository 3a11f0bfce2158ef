"""Score documents for toxicity by two language models, one of toxic and one of ordinary documents.

The models are Kneser-Ney models of the letters within words.  A letter is predicted from up to seven bytes before it, so the stem
of an abusive word is known with endings never seen.  Where a class has seen little, its model falls back on
continuation counts that both classes share and that all documents add to, labelled or not; a rare expression then
speaks for neither class.

The log-likelihood ratio of each word is summed over those that clearly speak for toxic, and divided by the root of
the text's length.  A few abusive words in a long text thus still count, and chance hits average out.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.llm.joins import sent_if_few
from mirrorline.llm.storage import map_batches, materialize, packed, quoted, unpacked
from mirrorline.llm.text import LOWER, NOT_ALPHANUMERIC, Texts, Words, mix, slices, split_words, texts_of
from mirrorline.sources.files import read_table

CELLS = 1 << 21
CALIBRATION_DOCS = 20_000
TOXIC_SCORE = 0.5

_GRAM_BYTES = 8
_BACKOFF_BYTES = (4, 2, 1)
_DISCOUNT = 0.9
_FOLDS = 3
_MARGINS = (1.0, 3.0)
_EDGE = np.uint64(0x20)  # stands before and after each word


def distinct_words(texts: Texts) -> Words:
    """The words of each text, each once; runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    order = np.lexsort((words.hash, words.text))
    again = np.zeros(order.size, bool)
    again[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (words.text[order][1:] == words.text[order][:-1])
    kept = np.sort(order[~again])
    return Words(*(part[kept] for part in words))


def letter_grams(texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, and its end, the byte with up to seven before it, packed into one number; and where each word begins.

    Leading zeros fill a gram near the beginning of its word.
    """
    size = end - start + 1
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    source = np.repeat(start, size) + place
    closes = np.zeros(place.size, bool)
    closes[first + size - 1] = True
    letters = np.where(closes, _EDGE, LOWER[texts.data[np.minimum(source, texts.data.size - 1)]].astype(np.uint64)) if place.size else np.zeros(0, np.uint64)
    grams = letters.copy()
    for back in range(1, _GRAM_BYTES):
        earlier = np.zeros_like(letters)
        earlier[back:] = letters[:-back]
        earlier = np.where(place >= back, earlier, np.where(place == back - 1, _EDGE, np.uint64(0)))
        grams |= earlier << np.uint64(8 * back)
    return grams, first


def _cells(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) % np.uint64(CELLS)).astype(np.int64)


def _count_grams(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in the toxic and ordinary documents of each fold, over (text, kind).

    A word counts once in a document.  ``kind`` is 2 x fold, plus 1 if toxic, or -1 for documents without a label, which only make grams known.
    """
    kinds = 2 * _FOLDS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = distinct_words(texts)
            # A word that many texts of a batch share is taken apart once.
            _, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
            kind = np.asarray(batch.column("kind"))[words.text]
            held = np.stack([np.bincount(which[kind == k], minlength=at.size) for k in range(kinds)])
            grams, first = letter_grams(texts, words.start[at], words.end[at])
            owner = np.repeat(np.arange(at.size), np.diff(first, append=grams.size))
            seen, place = np.unique(grams, return_inverse=True)
            columns = [pa.array(seen.view(np.int64)), pa.array(_cells(seen))]
            columns += [pa.array(np.bincount(place, weights=row[owner], minlength=seen.size).astype(np.int64)) for row in held]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "cell", *(f"n{k}" for k in range(kinds))])

    counts = map_batches(docs, count, "gram long, cell long, " + ", ".join(f"n{k} long" for k in range(kinds)))
    return counts.groupBy("gram", "cell").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(kinds)])


def _last(gram: str | Column, width: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * width) - 1))


def _discounted(count: Column, total: Column, followers: Column, lower: Column) -> Column:
    return (F.greatest(count - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * followers * lower) / total


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """(low, shared): the probability of a gram's last byte after three others, from how many longer grams continue in it."""
    levels = []
    for width in _BACKOFF_BYTES:
        counted = grams.groupBy(_last("gram", width).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        grams = materialize(counted, "continuations")
        levels.append(grams)
    found = None
    for level, width in zip(reversed(levels), (None, *reversed(_BACKOFF_BYTES))):
        lower = F.lit(1 / 256)
        if found is not None:
            level, lower = level.join(found, _last("gram", width) == found["low"]), F.col("shared")
        after = Window.partitionBy(F.shiftrightunsigned("gram", 8))
        found = level.select(F.col("gram").alias("low"), _discounted(F.col("n"), F.sum("n").over(after), F.count(F.lit(1)).over(after), lower).alias("shared"))
    return found


def _log_ratios(counts: DataFrame) -> DataFrame:
    """(cell, r0, r1, ...): how much each gram speaks for toxic, without the documents of each fold, and last with all.

    Grams that fall into one cell are averaged by how often labelled documents hold them.
    """
    rows = counts.join(_shared_backoff(counts.select("gram")), _last("gram", _BACKOFF_BYTES[0]) == F.col("low"))
    after = Window.partitionBy(F.shiftrightunsigned("gram", 8))  # at most 256 rows
    ratios = []
    for left_out in (*range(_FOLDS), None):
        logs = []
        for toxic in (0, 1):
            count = sum((F.col(f"n{2 * f + toxic}") for f in range(_FOLDS) if f != left_out), F.lit(0))
            total, followers = F.sum(count).over(after), F.count_if(count > 0).over(after)
            logs.append(F.log(F.when(total > 0, _discounted(count, total, followers, F.col("shared"))).otherwise(F.col("shared"))))
        ratios.append(logs[1] - logs[0])
    weight = sum((F.col(f"n{k}") for k in range(2 * _FOLDS)), F.lit(1))
    rows = rows.select("cell", weight.alias("weight"), *[r.alias(f"r{i}") for i, r in enumerate(ratios)])
    return rows.groupBy("cell").agg(*[(F.sum(F.col(f"r{i}") * F.col("weight")) / F.sum("weight")).cast("float").alias(f"r{i}") for i in range(_FOLDS + 1)])


def text_features(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    """How strongly the words of each text speak for toxic, beyond each margin, for its length."""
    count = len(texts.offsets) - 1
    words = distinct_words(texts)
    _, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
    grams, first = letter_grams(texts, words.start[at], words.end[at])
    each = np.add.reduceat(ratios[_cells(grams)].astype(np.float64), first)[which] if at.size else np.zeros(0)
    length = np.sqrt(np.maximum(np.bincount(words.text, minlength=count), 1))
    excess = [np.bincount(words.text, weights=np.maximum(each - margin, 0), minlength=count) / length for margin in _MARGINS]
    return np.log(0.01 + np.stack(excess, axis=1))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of grams by cell, and how a text's features make a probability."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        return _probability(text_features(texts, self.ratios), self.weights)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -500, 500)))


def fit_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    mean, scale = features.mean(0), features.std(0) + 1e-6
    inputs = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights, ridge = np.zeros(inputs.shape[1]), np.diag([1e-6] + [penalty] * features.shape[1])
    for _ in range(rounds):
        chance = _probability(inputs[:, 1:], weights)
        slope = inputs.T @ (chance - labels) + ridge @ weights
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge, slope)
        weights = weights - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    weights[1:] /= scale
    weights[0] -= weights[1:] @ mean
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn both language models from all documents that ``labels`` (key, label) marks 1 or 0.

    Keys with several rows are toxic if one of them says so; null keys and labels are left out.  What the models say is fitted to the
    labels on at most ``CALIBRATION_DOCS`` documents, each judged by models that have not seen its own third of the labelled
    documents.  Counts stay on the executors.  The driver gets an average for each of ``CELLS`` cells, 42 MB at most.  Unless both classes
    have labelled documents, a warning is given and the model scores every text 0.
    """
    marked = labels.select(F.col(quoted(key)).alias("_key"), F.col(quoted(label)).cast("int").alias("toxic")).dropna()
    marked = marked.where(F.col("toxic").isin(0, 1)).groupBy("_key").agg(F.max("toxic").alias("toxic"))
    marked = marked.select("_key", "toxic", F.pmod(F.xxhash64("_key"), F.lit(_FOLDS)).cast("int").alias("fold"))
    marked = materialize(marked, "toxicity-labels")
    texts = docs.select(F.col(quoted(key)).alias("_key"), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    kind = F.coalesce(2 * F.col("fold") + F.col("toxic"), F.lit(-1)).alias("kind")
    counts = materialize(_count_grams(texts.join(sent_if_few(marked), "_key", "left").select("text", kind)), "gram-counts")
    found = _log_ratios(counts).toArrow()
    ratios = np.zeros((_FOLDS + 1, CELLS), np.float32)
    for i in range(_FOLDS + 1):
        ratios[i, np.asarray(found["cell"])] = np.asarray(found[f"r{i}"])
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, fold = texts_of(batch.column("text")), np.asarray(batch.column("fold"))
            values = np.zeros((batch.num_rows, len(_MARGINS)))
            for f in np.unique(fold):
                values[fold == f] = text_features(texts, shared.value[f])[fold == f]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, values.T)], ["toxic", *(f"f{i}" for i in range(len(_MARGINS)))])

    chosen = F.broadcast(marked.orderBy(F.xxhash64("_key", F.lit(1)), "_key").limit(CALIBRATION_DOCS))
    sample = map_batches(texts.join(chosen, "_key").select("text", "toxic", "fold"), measure, "toxic int, " + ", ".join(f"f{i} double" for i in range(len(_MARGINS)))).toArrow()
    marks = np.asarray(sample["toxic"], np.float64)
    if len(set(marks.tolist())) < 2:
        warnings.warn("toxic and ordinary labelled documents are both needed to learn from; no text counts as toxic", stacklevel=2)
        return ToxicityModel(np.zeros(CELLS, np.float32), np.array([-1000.0] + [0.0] * len(_MARGINS)))
    features = np.column_stack([np.asarray(sample[f"f{i}"]) for i in range(len(_MARGINS))])
    return ToxicityModel(ratios[-1], fit_weights(features, marks))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; a null text counts as empty.

    All rows and columns stay, except one named like ``output``.
    """
    kept = [c for c in docs.columns if c != output]
    rows = docs.select(packed(kept), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(shared.value.score(texts_of(batch.column("text"))))], ["row", "score"])

    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return map_batches(rows, score, schema).select(*unpacked(kept), F.col("score").alias(output))


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, whose labels are never learned from.  Rows without a key belong to it."""
    return F.coalesce(F.crc32(F.col(quoted(key)).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    slim = docs.select("doc_id", "text", is_held_out().alias("held_out"))
    return score_toxicity(slim, model).select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
