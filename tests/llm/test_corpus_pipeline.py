import corpus_pipeline


def invented(start, n=60):
    """Made-up prose of distinct words."""
    return " ".join(f"word{i}" for i in range(start, start + n)) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    shared = invented(5000, 55)
    rows = [(1, invented(0)), (2, invented(0) + " end"), (3, invented(100) + "\n" + shared), (4, invented(200, 300) + "\n" + shared),
            (5, invented(600) + " " + invented(9000, 20)), (6, "too short"), (7, None), (8, invented(700).upper()), (9, invented(800))]
    df = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, invented(9000, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 3, 4, 9]
    assert got[1].text == invented(0) and got[3].text == rows[2][1]
    assert got[4].text == invented(200, 300) + "\n" and got[4].n_chars == len(got[4].text)
    assert all(r.ids[-1] == 2 for r in got.values())
