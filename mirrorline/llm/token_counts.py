"""Token counts of whole texts under a public tokenizer, without keeping the tokens.

Batches are balanced by bytes, and long texts are cut where the tokenizer would
cut them anyway: before a space that follows a character and precedes a word.
Byte-level tokenizers never join what lies on both sides of such a cut.  Natural
text repeats its words, so a batch encodes each distinct piece once and only the
lengths are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, packed, quoted, unpacked
from mirrorline.llm.text import slices
from mirrorline.sources.files import read_table

CONTEXT_TOKENS = 1024
_SEGMENT_CHARS = 1 << 20
_KEPT_PIECES = 300_000
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")


class PieceCounter:
    """Counts tokens by the pieces between safe cuts; lengths of recent pieces are kept.

    ``encode_lengths`` takes a list of strings and returns the number of tokens of each.
    """

    def __init__(self, encode_lengths: Callable[[list[str]], list[int]]):
        self._encode_lengths = encode_lengths
        self._after_space: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        segments, owner = [], []
        for i, text in enumerate(texts):
            for segment in _segments(text):
                segments.append(segment)
                owner.append(i)
        totals = [0] * len(texts)
        for i, n in zip(owner, self._count_segments(segments)):
            totals[i] += n
        return totals

    def _count_segments(self, segments: list[str]) -> list[int]:
        parts = [s.split(" ") for s in segments]
        # A space before more white space or the end may belong to a longer run, which is encoded as one.
        plain = [_SPACE_RUN.search(s) is None for s in segments]
        heads = [p[0] if ok else s for s, p, ok in zip(segments, parts, plain)]
        known = self._after_space
        if len(known) > _KEPT_PIECES:
            known.clear()
        new = list(set().union(*(p[1:] for p, ok in zip(parts, plain) if ok)).difference(known))
        known.update(zip(new, self._encode_lengths([" " + w for w in new])))
        rough = [_SAFE_CUT.split(h) if not ok else [h] for h, ok in zip(heads, plain)]
        lengths = iter(self._encode_lengths([x for r in rough for x in r]))
        totals = [sum(next(lengths) for _ in r) for r in rough]
        return [n + sum(map(known.__getitem__, p[1:])) if ok else n for n, p, ok in zip(totals, parts, plain)]


def _segments(text: str) -> Iterator[str]:
    """Cut a long text into segments of about a megabyte; a run without a safe cut stays whole."""
    start = 0
    while len(text) - start > _SEGMENT_CHARS:
        cut = _SAFE_CUT.search(text, start + _SEGMENT_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _counter(definition: str) -> PieceCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceCounter(lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Replace the text column by the number of tokens of every whole text.

    ``tokenizer_json`` is the path of a byte-level BPE definition of the tokenizers
    library, readable where this function is called.  No special tokens are added;
    their strings inside a text count as the library's default handles them.  A null
    or empty text has 0 tokens.  All rows stay, repeated ones too, and so do
    all other columns, except one that has the name of ``output`` already.
    """
    definition = Path(tokenizer_json).read_text(encoding="utf-8")
    kept = [c for c in docs.columns if c not in (text, output)]
    rows = docs.select(
        packed(kept), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text")
    )
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.string()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counter.count(texts), pa.int64())], ["row", "n"])

    schema = rows.select("row", F.lit(0).cast("long").alias("n")).schema
    counted = map_batches(rows, lengths, schema)
    return counted.select(*unpacked(kept), F.col("n").alias(output))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a context of 1,024 tokens.

    The tokenizer's folder comes from the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
