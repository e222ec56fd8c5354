import corpus_pipeline
from tests.llm.rows import DOCUMENTS, texts, words


def test_all_stages_in_order(spark, tmp_path):
    # Made-up documents: the second half are shouted junk.
    good = [t for t in texts() if t]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(good)]
    rows += [(1000 + i, " ".join(w.upper() + "!!" for w in words(60, i)), "en", "s", 0) for i in range(60)] + [(5000, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], int(r[0] < 1000), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] >= len(good) - 3 and counts[0] < len(rows) - 40
    assert counts == sorted(counts, reverse=True) and counts[-1] > 30
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.where("length(ids) = 4 * length").count() == packed.count()
