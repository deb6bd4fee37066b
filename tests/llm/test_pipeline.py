import corpus_pipeline


def test_every_stage_decides(spark, tmp_path):
    item = "the seventh lamp stands behind the second door of the old house near the river and never goes out"
    texts = {i: f"quiet morning number {i} by the lake with " + " ".join(f"word{(i * k) % 97}" for k in range(1, 40)) for i in range(60)}
    texts |= {i: " ".join(w.upper() + "!!" for w in texts[i].split()) for i in range(0, 60, 3)}
    texts |= {100: texts[1], 101: texts[2] + " end", 102: texts[4] + " " + item, 103: None, 104: ""}
    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, id string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    good = {i for i in range(60) if i % 3}
    assert good - {1} <= set(kept) and kept[2].restored
    assert not set(kept) & {*range(0, 60, 3), 1, 101, 102}
