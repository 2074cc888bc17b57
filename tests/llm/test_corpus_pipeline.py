"""Every stage of the corpus preparation on documents whose columns are null."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven"


@pytest.fixture(scope="module")
def unlabelled(spark):
    # The password is made up for the test.
    texts = ["a plain text about nothing", "A plain text about nothing", f"so {PASSAGE}", "my password=hunter22 is here", "12 34", None]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def place(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, PASSAGE), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.identify_languages, [0, 1, 2, 3]),
        (corpus_pipeline.drop_similar, [0, 2, 3, 4, 5]),
        (corpus_pipeline.drop_benchmark_passages, [0, 1, 3, 4, 5]),
        (corpus_pipeline.blank_secrets, [0, 1, 2, 3, 4, 5]),
    ],
)
def test_stages_keep_unlabelled_documents(spark, unlabelled, place, stage, kept):
    got = stage(spark, unlabelled, place).orderBy("doc_id")
    assert got.columns == unlabelled.columns
    rows = got.collect()
    assert [r["doc_id"] for r in rows] == kept and {r["lang"] for r in rows} == {None}
    if stage is corpus_pipeline.blank_secrets:
        assert rows[3]["text"] == "my [SECRET] is here" and rows[5]["text"] is None


def test_null_and_repeated_ids_lose_no_documents(spark, place):
    texts = [(None, "the first text has no id"), (None, "nor has this other one"), (7, "two texts share"), (7, "an id by mistake"), (8, "The first text has no ID")]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in texts], SCHEMA)
    found = lambda stage: sorted(r["text"] for r in stage(spark, docs, place).collect())
    assert found(corpus_pipeline.identify_languages) == found(corpus_pipeline.drop_benchmark_passages) == sorted(t for _, t in texts)
    assert found(corpus_pipeline.drop_similar) == sorted(t for _, t in texts[1:])


def test_stages_keep_columns_of_any_name(spark, place):
    names = ["_row", "lang_pred", "secrets", "_secrets", "component_id", "n_hit"]
    texts = ["a plain text about nothing", f"so {PASSAGE}", "my password=hunter22 is here"]  # the password is made up
    docs = spark.createDataFrame([(i, t, "en", None, None, *names) for i, t in enumerate(texts)], SCHEMA + "".join(f", {n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, place)
        assert docs.columns[5:] == names
    rows = docs.orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"], *r[5:]) for r in rows] == [(i, "en", *names) for i in (0, 2)] and rows[1]["text"] == "my [SECRET] is here"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_unlabelled_documents_are_packed(spark, unlabelled, place):
    assert {r["doc_id"] for r in corpus_pipeline.pack(spark, unlabelled, place).collect()} == set(range(6))
