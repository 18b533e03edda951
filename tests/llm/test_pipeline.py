"""The corpus pipeline on a folder of small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    def text(n):
        return " ".join(f"w{(n * 7919 + i * 104729) % 9973}" for i in range(40))

    rows = [(i, text(i)) for i in range(6)] + [
        (6, text(1)), (7, "too short"), (8, text(8) + " one two three four five six seven eight nine ten"),
        (9, text(9) + " mail a@b.example.org"), (10, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", "One two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 9] and kept[9].endswith("mail <email>")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(kept)
