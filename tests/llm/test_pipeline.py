"""The whole way from documents to training sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_hand_on_documents(spark, docs, rows, tmp_path):
    docs = docs.withColumns({name: F.lit("own") for name in ("score", "predicted", "n_lines", "_key", "document")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path))
        assert after.dtypes == kept.dtypes, name
        kept = after.checkpoint()
        assert not kept.isEmpty()
        assert kept.filter("score <> 'own' OR n_lines <> 'own' OR _key <> 'own'").isEmpty(), name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_an_empty_corpus_passes(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_toxic_documents_go_and_clean_ones_stay(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).join(labels, "doc_id").groupBy("toxic").count()
    kept = {r.toxic: r["count"] for r in kept.collect()}
    every = {r.toxic: r["count"] for r in docs.join(labels, "doc_id").groupBy("toxic").count().collect()}
    # Some texts are labelled toxic without a word that shows it.
    assert kept.get(1, 0) <= 0.5 * every[1] and kept[0] >= 0.98 * every[0]
