"""Prepare a corpus of documents for training: five stages, each of which works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.decontaminate import find_benchmark_passages
from mirrorline.llm.jaccard_join import link_similar
from mirrorline.llm.joins import sent_if_few
from mirrorline.llm.line_dedup import build_index, drop_repeated_lines
from mirrorline.llm.mixing import repeat_by_mix, repeating_weights
from mirrorline.llm.quality import ACCEPTED_SCORE, is_held_out, learn_quality, score_quality
from mirrorline.llm.storage import materialize, packed, unpacked
from mirrorline.sources.files import read_table

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5


def _boxed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row), where ``row`` holds all other columns, so that they can't clash with those an operator adds."""
    return docs.select("doc_id", "text", packed([c for c in docs.columns if c not in ("doc_id", "text")]))


def _unboxed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality.  Null and empty texts are scored as one empty line."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    return _unboxed(score_quality(_boxed(docs), model).where(F.col("score") >= ACCEPTED_SCORE), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them, and count characters anew.  Null texts become empty."""
    cleaned = _unboxed(drop_repeated_lines(_boxed(docs), build_index(docs)), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows that share a doc_id are one document, and stay or go together.  Those without a doc_id, and without words, stay.
    """
    groups = link_similar(docs, SIMILAR_PERCENT, SHINGLE_WORDS)
    copies = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct(), "near-copies")
    boxed = docs.select("doc_id", packed(docs.columns))
    return boxed.join(sent_if_few(copies), F.col("doc_id") == F.col("dropped"), "left_anti").select(*unpacked(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark.  Null texts and null items repeat nothing."""
    rows = _boxed(docs).withColumn("searched", F.col("text"))
    found = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), text="searched")
    return _unboxed(found.where(F.size("hits") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target sizes: a row for each time that a document is taken, numbered by ``copy``.

    A column that has this name already is replaced.  Repeated rows are taken equally often.
    """
    return repeat_by_mix(docs, repeating_weights(docs))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
