"""The stages of the corpus pipeline on documents made up for the test."""

import corpus_pipeline
from tests.llm.rows import prose


def test_stages_keep_clean_documents(spark, tmp_path):
    item = " ".join(prose(77, 40))
    clean = [(i, " ".join(prose(i, 80))) for i in range(10)]
    rows = [*clean, (20, clean[3][1] + " more"), (21, "123 456"), (22, None), (23, f"{' '.join(prose(23, 20))} {item}")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == list(range(10))
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == list(range(10))
