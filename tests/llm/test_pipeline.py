"""Stages of the corpus pipeline on small tables made up for the tests."""

import os

import corpus_pipeline


def test_classifier_keeps_columns_named_like_its_results(spark, scratch):
    good, bad = "The river was calm, and people walked home. ", "$$ ### %% buy!! $$ ### "
    docs = [(k, (good, bad)[k % 2] * (5 + k % 7), "own", 7, True) for k in range(400)]
    spark.createDataFrame([(k, 1 - k % 2) for k in range(400)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    table = spark.createDataFrame(docs, "doc_id long, text string, score string, predicted int, held_out boolean")
    kept = corpus_pipeline.drop_low_quality(spark, table, scratch).collect()
    assert {tuple(r) for r in kept} == {d for d in docs if d[0] % 2 == 0}
