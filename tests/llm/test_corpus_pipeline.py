"""Stages of the corpus pipeline on rows whose identifiers repeat or are null."""

from collections import Counter

import corpus_pipeline

# Texts made up for the tests.
LONG = " ".join(f"word{i}" for i in range(60))
NEAR = LONG + " and more"
OTHER = " ".join(f"other{i}" for i in range(60))
THIRD = " ".join(f"third{i}" for i in range(60))


def left_by(apply, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return Counter((r["doc_id"], r["text"]) for r in apply(spark, docs, str(folder)).collect())


def test_exact_copies_leave_one_row_each(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (2, OTHER), (None, LONG), (None, THIRD), (None, THIRD)]
    assert left_by(corpus_pipeline.drop_exact_copies, spark, rows) == Counter([(1, LONG), (2, OTHER), (None, THIRD)])


def test_near_copies_leave_one_row_each(spark):
    rows = [(3, NEAR), (2, LONG), (3, OTHER), (4, THIRD), (4, THIRD), (None, LONG), (None, OTHER + " x"), (None, None), (5, "")]
    assert left_by(corpus_pipeline.drop_near_copies, spark, rows) == Counter(
        [(2, LONG), (3, OTHER), (4, THIRD), (None, None), (5, "")])


def test_leaks_take_only_their_own_rows(spark, tmp_path):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, NEAR), (1, OTHER), (None, LONG), (None, THIRD), (2, THIRD), (2, THIRD)]
    assert left_by(corpus_pipeline.drop_benchmark_leaks, spark, rows, tmp_path) == Counter(
        [(1, OTHER), (None, THIRD), (2, THIRD), (2, THIRD)])


def test_rows_have_keys_from_the_first_stage_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.drop_low_quality(spark, docs.union(docs), folder).select("doc_id", corpus_pipeline.ROW_KEY).collect()
    assert rows and set(Counter(r[0] for r in rows).values()) == {2} and len({r[1] for r in rows}) == len(rows)
