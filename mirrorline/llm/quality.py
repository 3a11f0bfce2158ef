"""Score documents by a linear-chain conditional random field that labels every line good or bad.

A line is seen through simple measures of its characters and words, and those of the lines
around it.  The field also learns how labels follow each other, so a doubtful line takes after
its neighbours.  A document's quality is the probability of good lines, weighted by their length.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, packed, quoted, unpacked
from mirrorline.llm.text import WHITESPACE, Texts, slices, split_words, texts_of
from mirrorline.sources.files import read_table

TRAINING_DOCS = 6_000
ACCEPTED_SCORE = 0.7

_KINDS = np.full(256, 5, np.uint8)  # ASCII characters not named below
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", WHITESPACE, b".,;:'\"-!?()")):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 6
_CHAIN_LINES = 400
_CERTAIN = 40.0  # log odds of a label beyond doubt


def _spread(values: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owners, weights=values, minlength=count)


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the length of each, and the first line of each text (and the end).

    A text without characters is one empty line.
    """
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((texts.offsets[1:], breaks)))
    first = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(breaks, texts.offsets)) + 1)))
    lines, count = Texts(texts.data, np.append(starts, texts.data.size)), starts.size
    length = ends - starts

    kinds = np.zeros((7, count))
    sums = np.zeros(texts.data.size + 1, np.int64)
    classes = _KINDS[texts.data]
    for kind in range(7):
        np.cumsum(classes == kind, out=sums[1:])
        kinds[kind] = sums[ends] - sums[starts]
    words = split_words(lines, WHITESPACE)
    n_words = np.bincount(words.text, minlength=count).astype(float)
    sizes = (words.end - words.start).astype(float)
    per_word, per_byte = 1 / np.maximum(n_words, 1), 1 / np.maximum(length, 1)
    mean = _spread(sizes, words.text, count) * per_word
    same = np.zeros(words.hash.size, bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    order = np.lexsort((words.hash, words.text))
    again = np.zeros(words.hash.size, bool)
    again[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (words.text[order][1:] == words.text[order][:-1])
    owner = words.text[order]
    own = np.stack(
        [
            np.ones(count),
            kinds[0] * per_byte, kinds[1] * per_byte, kinds[2] * per_byte, kinds[4] * per_byte, kinds[5] * per_byte, kinds[6] * per_byte,
            np.minimum(kinds[5] * per_word, 3),
            np.log1p(n_words), np.log1p(length), np.minimum(mean, 30) / 10, np.minimum(np.sqrt(_spread(sizes**2, words.text, count) * per_word), 30) / 10,
            _spread(same, words.text, count) * per_word, _spread(again, owner, count) * per_word,
            _spread(sizes <= 3, words.text, count) * per_word,
            n_words < 8,
        ],
        axis=1,
    )
    number = np.arange(count)
    text = np.searchsorted(first, number, side="right") - 1
    opens, closes = number == first[text], number == first[text + 1] - 1
    before = np.where(opens[:, None], 0, own[np.maximum(number - 1, 0)])
    after = np.where(closes[:, None], 0, own[np.minimum(number + 1, count - 1)])
    size = np.log1p(np.diff(texts.offsets))[text]
    alone = np.stack([opens, closes, opens & closes, size / 10, size < np.log(80), size < np.log(200), size < np.log(400)], axis=1)
    return np.hstack([own, before, after, alone]), length.astype(float), first


N_FEATURES = line_features(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]


@dataclass(frozen=True)
class LineModel:
    """Weights of a field over two labels: how much a line's features speak for good, and how much equal neighbours count."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    bond: float

    def line_odds(self, features: np.ndarray) -> np.ndarray:
        return (features - self.means) / self.scales @ self.weights


def chain_marginals(odds: np.ndarray, bond: float) -> np.ndarray:
    """The probability of good for each line of one chain, by passing messages forward and backward.

    A message is the log odds that the lines on one side speak for.
    """

    def passed(values: list[float]) -> list[float]:
        message, messages = 0.0, []
        for value in values:
            messages.append(message)
            total = value + message
            # log((e^(total + bond) + 1) / (e^total + e^bond)), safe for large values
            message = _soft_max(total + bond, 0.0) - _soft_max(total, bond)
        return messages

    values = odds.tolist()
    forward, backward = np.array(passed(values)), np.array(passed(values[::-1])[::-1])
    return 1 / (1 + np.exp(-np.clip(odds + forward + backward, -500, 500)))


def _soft_max(a: float, b: float) -> float:
    high, gap = (a, b - a) if a > b else (b, a - b)
    return high + math.log1p(math.exp(gap)) if gap > -36 else high


def train_line_model(chains: list[np.ndarray], labels: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> LineModel:
    """Fit the field to documents whose lines all carry the document's label.

    The likelihood of a labelling is maximised by gradient steps with momentum (Adam); chains of about the same length run side by side.
    """
    everything = np.vstack(chains)
    means, scales = everything.mean(0), everything.std(0)
    means, scales = np.where(scales > 1e-9, means, 0), np.where(scales > 1e-9, scales, 1)
    order = np.argsort([len(c) for c in chains])
    groups = []
    for part in np.array_split(order, max(1, min(24, len(order)))):
        longest = max(len(chains[i]) for i in part)
        block, mask = np.zeros((len(part), longest, everything.shape[1])), np.zeros((len(part), longest), bool)
        for k, i in enumerate(part):
            block[k, : len(chains[i])] = (chains[i] - means) / scales
            mask[k, : len(chains[i])] = True
        groups.append((block, mask, labels[part].astype(float)))
    values = np.zeros(everything.shape[1] + 1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        slope = penalty * len(chains) * values
        for block, mask, label in groups:
            slope += _slope(block, mask, label, values[:-1], values[-1])
        slope /= len(chains)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(means, scales, values[:-1], float(values[-1]))


def _slope(block: np.ndarray, mask: np.ndarray, label: np.ndarray, weights: np.ndarray, bond: float) -> np.ndarray:
    """Gradient of the negative log likelihood: expected minus seen features, and equal neighbours."""
    odds = np.where(mask, block @ weights, 0)
    steps = odds.shape[1]
    forward, backward = np.zeros_like(odds), np.zeros_like(odds)
    through = lambda total: np.logaddexp(total + bond, 0) - np.logaddexp(total, bond)
    for t in range(1, steps):
        forward[:, t] = through(odds[:, t - 1] + forward[:, t - 1])
        back = through(odds[:, steps - t] + backward[:, steps - t])
        backward[:, steps - t - 1] = np.where(mask[:, steps - t], back, 0)
    good = 1 / (1 + np.exp(-np.clip(odds + forward + backward, -500, 500)))
    missed = np.where(mask, good - label[:, None], 0)
    left, right = odds[:, :-1] + forward[:, :-1], odds[:, 1:] + backward[:, 1:]
    equal = np.logaddexp(left + right, 0) + bond
    unequal = np.logaddexp(left, right)
    equals = 1 / (1 + np.exp(np.clip(unequal - equal, -500, 500)))
    return np.append(np.einsum("ij,ijk->k", missed, block), np.where(mask[:, 1:], equals - 1, 0).sum())


def _chain_features(docs: DataFrame) -> DataFrame:
    """(label, lines, features) of (label, text), for a sample small enough to train on."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, _, first = line_features(texts_of(batch.column("text")))
            content = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(np.diff(first)), pa.array(content, pa.binary())], ["label", "lines", "features"])

    return map_batches(docs, measure, "label int, lines long, features binary")


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = TRAINING_DOCS) -> LineModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their key.

    Rows of ``labels`` (key, label) with nulls are left out.  The sample bounds what reaches the driver.
    Without any labelled document nothing is known to be bad: a warning is given, and the model scores every text 1.
    """
    chosen = labels.select(F.col(quoted(key)).alias("_key"), F.col(quoted(label)).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(sample)
    texts = docs.select(F.col(quoted(key)).alias("_key"), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    rows = _chain_features(texts.join(F.broadcast(chosen), "_key").select("label", "text")).collect()
    if not rows:
        warnings.warn("there are no labelled documents to learn from, so every text counts as good", stacklevel=2)
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.eye(1, N_FEATURES)[0] * _CERTAIN, 0.0)
    chains, marks = [], []
    for row in rows:
        lines = np.frombuffer(row["features"], np.float32).reshape(row["lines"], -1).astype(np.float64)
        # A long document trains as several chains, which keeps those that run side by side about as long.
        parts = np.array_split(lines, -(-len(lines) // _CHAIN_LINES))
        chains += parts
        marks += [row["label"]] * len(parts)
    return train_line_model(chains, np.array(marks))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the quality of every whole text, from 0 to 1.

    A null or empty text is scored as one empty line.  All rows and columns stay, except one named like ``output``.
    """
    kept = [c for c in docs.columns if c != output]
    rows = docs.select(packed(kept), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, length, first = line_features(texts_of(batch.column("text")))
            odds, weights = shared.value.line_odds(features), length + 1
            scores = [float(np.average(chain_marginals(odds[a:b], shared.value.bond), weights=weights[a:b])) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return map_batches(rows, score, schema).select(*unpacked(kept), F.col("score").alias(output))


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col(quoted(key)).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    slim = docs.select("doc_id", "text", is_held_out().alias("held_out"))
    return score_quality(slim, model).select("doc_id", "held_out", "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
