"""Stages of the corpus pipeline on rows with shared or missing ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int"


def test_near_copies_go_and_other_texts_under_their_id_stay(spark):
    copy = " ".join(f"river{i}" for i in range(60))
    other = " ".join(f"stone{i}" for i in range(60))
    rows = [(5, copy, 0), (7, copy, 0), (7, other, 0), (8, "twice the same row", 0), (8, "twice the same row", 0),
            (9, None, 0), (None, copy, 0), (None, copy, 0)]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:1] + rows[2:4] + rows[5:], key=str)


def test_benchmark_items_go_whatever_the_row_id(spark, scratch_dir):
    item = "Which of the seven bridges was closed first, and in which year did it open again?"
    spark.createDataFrame([(1, item), (2, " ")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"Question: {item} Answer", 0), (None, f"See: {item}", 0), (1, "An ordinary text.", 0), (None, None, 0), (3, "", 0)]
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)


def test_a_whole_run_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefghijklm") for _ in range(7))  # noise, so that texts are not near copies
    texts = [" ".join(word() for _ in range(60)) for _ in range(120)]
    item = "Which of the seven bridges was closed first, and in which year did it open again?"
    insult = "you are a zorgwumpel"  # a made-up insult that the labels teach
    toxic = {i: f"{insult} {texts[i]} zorgwumpel" for i in range(0, 60, 2)}
    rows = [(i, toxic.get(i, text), "en", "s", 0, 1.5) for i, text in enumerate(texts)]
    rows += [(200, texts[101], "en", "s", 0, 1.5), (201, f"{item} {texts[3][:90]}", "en", "s", 0, 1.5), (202, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {row["doc_id"] for row in packed.collect()} == {i for i in range(120) if i not in toxic} | {202}


def test_an_empty_table_gives_an_empty_result(spark, scratch_dir):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
