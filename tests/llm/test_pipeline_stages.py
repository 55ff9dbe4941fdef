"""Stages of the corpus pipeline on tables with odd rows and columns; all texts are made up for the tests."""

import random

import pytest

from landtake.llm import pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, copies long, count long, row long, doc string, col string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)

    def words(k):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(k))

    texts = [words(30 + i % 40) for i in range(80)]
    # Rows without an id, two ids with several texts, copies, and texts without a word.
    ids = [None if i % 8 == 0 else 7 if i in (20, 21) else i for i in range(80)]
    rows = [*zip(ids, texts), (200, texts[3]), (200, texts[3]), (None, texts[0]), (201, None), (202, ""), (None, None)]
    return spark.createDataFrame([(i, t, "en", "ab"[n % 2], len(t or ""), "x", n, 5, 6, "y", "z") for n, (i, t) in enumerate(rows)], SCHEMA).cache()


def test_one_of_each_group_stays(spark, docs):
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect() if r.text]
    assert len(texts) == len(set(texts)) == 80


def test_mix_meets_its_targets_without_ids(spark, docs):
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.schema.names == docs.columns

    def size(rows, source):
        return sum(len(r.text.split()) for r in rows if r.text and r.source == source)

    before, after = docs.collect(), mixed.collect()
    a, b = size(before, "a"), size(before, "b")
    most = min(2.0 * a, 1.5 * (a + b) * 5 / 7)  # source a has weight 5, b has 2
    assert size(after, "a") == pytest.approx(most, abs=150)
    assert size(after, "b") == pytest.approx(1.5 * (a + b) - most, abs=150)


def test_repeats_go_and_columns_stay(spark, docs):
    kept = pipeline.without_repeats(spark, docs, "")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_empty_table(spark, docs):
    empty = docs.limit(0)
    for stage in (pipeline.one_of_each_group, pipeline.without_repeats, pipeline.mixed_sources):
        assert stage(spark, empty, "").collect() == []
