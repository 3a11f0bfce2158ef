import os

import corpus_pipeline
from mirrorline.llm.storage import materialize


def test_stages_take_effect_and_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left and left <= ids and docs.columns[: len(columns)] == columns
        ids = left
    assert docs.columns == [*columns, "copy"]
