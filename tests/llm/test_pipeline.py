"""Stages of the corpus pipeline on tables with odd ids or labels."""

import corpus_pipeline


def test_stages_keep_rows_with_null_or_repeated_ids(spark):
    rows = [(7, "a text of its own, seven"), (7, "another text under the same id"), (None, "one without an id"), (None, "and one more that has none"), (1, "plain")]
    clashing = [(*row, "a", 3, "c", "d") for row in rows]
    docs = spark.createDataFrame(clashing, "doc_id long, text string, id string, row_key int, cleaned string, row string")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each_group):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))


def test_all_documents_stay_without_labels_of_their_own(spark, scratch):
    docs = spark.createDataFrame([(1, "a clean text"), (2, "another one")], "doc_id long, text string")
    spark.createDataFrame([(77, 1), (78, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, scratch).count() == 2


def test_near_copies_go_and_empty_tables_pass(spark):
    words = [f"word{i}" for i in range(200)]
    near = " ".join([*words[:100], "changed", *words[101:]])
    rows = [(1, " ".join(words), 0), (2, near, 0), (3, "a text of its own that nothing else is like", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.hide_personal_data, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0
