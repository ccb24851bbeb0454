import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from ledgerlake.llm.common import read, stored


def test_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-" + name.replace(" ", "-"))
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.7 * left[0]
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*columns, "copy"] and mixed.count() > 0


def test_empty_and_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read(spark, folder, "documents")
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_documents_with_benchmark_items_go_with_or_without_an_id(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "so " + item), (1, item + " then"), (2, "nothing of it"), (None, "nor here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == ["", "nor here", "nothing of it"]


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "thing"))
    rows = [(4, text), (4, text), (6, text), (9, text + " more"), (5, other), (5, other), (7, "neither of the two"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 7]


def test_different_texts_with_one_id_stay(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "thing"))
    docs = spark.createDataFrame([(1, a), (5, a), (5, b)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {(1, a), (5, b)}


def test_texts_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_languages(spark, docs, "").collect() == docs.collect()
