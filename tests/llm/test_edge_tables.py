"""Every job and every stage of the corpus preparation on empty tables, and on rows with nulls, repeats and clashing columns."""

import math

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mirrorline.llm import decontaminate, jaccard_join, line_dedup, main_text, mixing, quality, token_counts, toxicity, vector_dedup, warc
from tests.llm.helpers import ODD_TEXTS, prose

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = {
    mixing.document_mix: ("documents", "doc_id"),
    decontaminate.document_contamination: ("documents", "doc_id"),
    main_text.page_main_text: ("pages", "page_id"),
    line_dedup.document_line_dedup: ("documents", "doc_id"),
    quality.document_quality: ("documents", "doc_id"),
    toxicity.document_toxicity: ("documents", "doc_id"),
    vector_dedup.embedding_duplicates: ("embeddings", "vec_id"),
    jaccard_join.document_similarity_groups: ("documents", "doc_id"),
    warc.page_archive_records: ("pages", "page_id"),
    token_counts.document_token_counts: ("documents", "doc_id"),
}
# Columns that the operators use as names of their own.
CLASHES = ["row", "_score", "score", "_text", "hits", "items", "n_words", "n_lines", "n_dropped", "drops", "component_id", "copies", "size", "key", "a.b"]


def odd_tables():
    """Made-up rows: nulls in every column, and rows that occur twice."""
    texts = [*ODD_TEXTS, *(" ".join(prose(k % 9, 80)) for k in range(30))]
    documents = [(k, t, None if k % 5 == 0 else "en", [None, "", "a"][k % 3], None) for k, t in enumerate(texts)]
    return {
        "documents": documents + documents[-3:] + [(None, "no key", None, None, None), (None, None, None, None, None)],
        "labels": [(k, None if k % 7 == 0 else int(k >= len(ODD_TEXTS)), None) for k in range(len(texts))] + [(None, 1, 0), (None, None, None)],
        "benchmark": [(1, " ".join(prose(3, 20))), (1, " ".join(prose(3, 20))), (None, " ".join(prose(4, 12))), (2, None), (None, None)],
        "pages": [(k, None if k % 2 else "u", t) for k, t in enumerate(texts)] + [(0, "u", None), (None, "u", "<p>no key</p>"), (None, None, None)],
        "embeddings": [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, None, 1), (4, [], 1), (5, [None, 1.0], 1), (6, [math.nan, 1.0], 1), (7, [0.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, None, None)],
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    made = {}
    for name, rows in {"odd": odd_tables(), "empty": {}}.items():
        made[name] = str(tmp_path_factory.mktemp(name))
        for table, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(table, []), schema).write.parquet(f"{made[name]}/{table}.parquet")
    return made


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_a_row_for_each_row(spark, folders, job):
    table, key = JOBS[job]
    ids = lambda rows: sorted((r[0] is None, r[0] or 0) for r in rows)
    assert job(spark, folders["empty"]).collect() == []
    assert ids(job(spark, folders["odd"]).select(key).collect()) == ids((r[0],) for r in odd_tables()[table])


def test_pipeline_of_empty_tables_is_empty(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).collect() == []


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_keep_columns_whatever_their_names(spark, folders, stage):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in CLASHES])
    left = stage(spark, docs, folders["odd"])
    assert left.columns == docs.columns + ["copy"] * (stage is corpus_pipeline.mix)
    rows = left.collect()
    assert rows and all(r[c] == f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for r in rows for c in CLASHES)
    assert stage(spark, docs.limit(0), folders["odd"]).collect() == []
