"""The corpus pipeline on made-up documents of which each stage has one to act on."""

import random

import corpus_pipeline


def test_every_decision_takes_effect(spark, scratch):
    rng = random.Random(16)
    words = [f"word{i}" for i in range(300)]

    def said(n=80):
        return " ".join(rng.choices(words, k=n)) + "."
    good = [said() for _ in range(60)]
    poor = ["$$$ %%% ### !!! " * 20 + str(k) for k in range(60)]
    exam = said(40)
    special = [good[0] + " more", f"{said(30)} {exam}", f"{said()} write to ann@mail.org today", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(good + special[:3] + poor + special[3:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int(i < 63)) for i, t, *_ in rows if t]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == columns
            kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(range(63)) <= set(kept[0]) and not set(range(63, 123)) & set(kept[0])
    assert set(kept[0]) - set(kept[1]) == {60}
    assert set(kept[1]) - set(kept[2]) == {61}
    assert set(kept[3]) == set(kept[2]) and "[email]" in kept[3][62] and "ann@" not in kept[3][62]
    assert {i for r in docs.collect() for i in r["doc_ids"]} <= set(kept[3])
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
