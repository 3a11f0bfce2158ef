"""Words and word shingles of whole Arrow batches, found and hashed with numpy.

Texts arrive as UTF-8 bytes.  Every character that separates words is ASCII, so
bytes can be classified one by one without decoding.  Hashes are 64 bits wide and
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20
_HASH_BYTES = 1 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd_numbers(seed: int, count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_LETTERS = _odd_numbers(1, 256)
_PLACES = _odd_numbers(2, 64)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in reading order: text index, byte range in the texts' data, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Shingles(NamedTuple):
    """Word shingles in reading order within each length: text index, index of the first word, and hash."""

    text: np.ndarray
    word: np.ndarray
    hash: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text gets a batch of its own."""
    for batch in batches:
        offsets = texts_of(batch.column(column)).offsets
        start, rows = 0, batch.num_rows
        while start < rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), rows)
            yield batch.slice(start, end - start)
            start = end


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a binary Arrow column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def split_words(texts: Texts, separators: bytes) -> Words:
    """Split texts at ``separators`` (ASCII) after lower-casing A-Z; words end with their text."""
    size = texts.data.size
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    letters = _LETTERS.copy()
    letters[list(separators)] = 0
    lowered = LOWER[texts.data]
    inside = letters[lowered] != 0
    opens = np.zeros(size + 1, bool)
    opens[texts.offsets] = True
    edge = np.concatenate(([True], inside[1:] != inside[:-1])) | opens[:-1]
    start = np.flatnonzero(edge & inside)
    edge = np.concatenate((inside[1:] != inside[:-1], [True])) | opens[1:]
    end = np.flatnonzero(edge & inside) + 1
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(text, start, end, _hash_words(letters[lowered] if size <= _HASH_BYTES else None, letters, lowered, start, end))


def _hash_words(values: np.ndarray | None, letters: np.ndarray, lowered: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words, worked out for about a megabyte of text at a time."""
    hashes = np.zeros(start.size, np.uint64)
    if start.size == 0:
        return hashes
    powers = np.full(int((end - start).max()), 0xD1342543DE82EF95, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    cuts = np.unique(np.concatenate((np.searchsorted(start, np.arange(0, lowered.size, _HASH_BYTES)), [start.size])))
    if cuts[0] != 0:
        cuts = np.concatenate(([0], cuts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = start[a], end[b - 1]
        begins = start[a:b] - low
        place = np.arange(high - low) - np.repeat(begins, np.diff(np.concatenate((begins, [high - low]))))
        np.minimum(place, powers.size - 1, out=place)
        block = values[low:high] if values is not None else letters[lowered[low:high]]
        hashes[a:b] = np.add.reduceat(block * powers[place], begins)
    return mix(hashes)


def runs(words: Words, size: int) -> Shingles:
    """Every run of exactly ``size`` words within a text."""
    last = max(words.hash.size - size + 1, 0)
    first = np.flatnonzero(words.text[:last] == words.text[size - 1 :][:last])
    return Shingles(words.text[first], first, _hash_run(words.hash, first, size))


def shingles(words: Words, width: int) -> Shingles:
    """Every run of ``width`` words within a text; a text of fewer words, but not none, is one shingle."""
    found = [runs(words, width)]
    first = np.flatnonzero(np.diff(words.text, prepend=-1))
    length = np.diff(first, append=words.text.size)
    for size in range(1, width):
        short = first[length == size]
        found.append(Shingles(words.text[short], short, _hash_run(words.hash, short, size)))
    return Shingles(*map(np.concatenate, zip(*found)))


def _hash_run(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    total = np.full(first.size, size, np.uint64)
    for k in range(size):
        total += hashes[first + k] * _PLACES[k]
    return mix(total)


def shingle_sets(texts: Texts, separators: bytes, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = shingles(split_words(texts, separators), width)
    order = np.argsort(found.text, kind="stable")
    hashes = found.hash[order]
    bounds = np.searchsorted(found.text[order], np.arange(len(texts.offsets)))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
