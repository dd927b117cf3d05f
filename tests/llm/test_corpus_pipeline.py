"""Stages of the corpus pipeline on small invented rows."""

import corpus_pipeline


def test_documents_without_any_label_stay(spark):
    rows = [(1, "the cat sat"), (2, None), (3, "12 34 !"), (4, "été"), (5, "")]
    docs = spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, None), (4, None)}
