from corpus_pipeline import one_of_each_group, without_benchmarks


def test_repeated_and_missing_ids(spark, tmp_path):
    text, other, item = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, text), (5, text), (None, text), (3, text), (None, other), (None, other), (8, None), (8, ""), (9, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text), (None, other), (8, None), (8, ""), (9, item)], key=str)
    clean = without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted(rows[:8], key=str)
