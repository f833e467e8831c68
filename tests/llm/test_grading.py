import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from sensorloom.llm import grading, queries
from tests.llm.support import column, documents, prose
from tests.support import dicts, frame, sorted_tuples


def make_ratings_df(spark, rows):
    return frame(
        spark,
        "doc_id long, grade int",
        ({"doc_id": doc_id, "grade": grade} for doc_id, grade in rows),
    )


def make_graded_text(seed, grade, words=200):
    """Generate text whose fraction of uppercase words increases as the grade drops from 5 to 1."""
    rng = random.Random(-seed)
    return " ".join(
        word.upper() if rng.random() < (5 - grade) / 5 else word
        for word in prose(seed, words).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [1 + seed % 5 for seed in range(300)]
    docs_df = documents(
        spark,
        [*(make_graded_text(seed, grade) for seed, grade in enumerate(grades)), None],
    )
    return grading.fit(
        docs_df.union(docs_df),
        make_ratings_df(
            spark, [*enumerate(grades), (0, 5), (None, 3), (7, None), (300, 1)]
        ),
    )


def test_predicts_five_grades_on_held_out_texts(spark, model):
    grades = [1 + seed % 5 for seed in range(200)]
    docs_df = documents(
        spark,
        [make_graded_text(1000 + seed, grade) for seed, grade in enumerate(grades)],
    )
    graded_df = grading.grade(docs_df, model, min_grade=4)
    assert model.grades == (1, 2, 3, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert np.mean(np.round(column(graded_df, "expected_grade")) == grades) >= 0.9
    assert (
        np.mean(
            (np.array(column(graded_df, "tail_probability")) > 0.5)
            == (np.array(grades) >= 4)
        )
        >= 0.95
    )


def test_select_preserves_input_columns_and_drops_blank_texts(spark, model):
    texts = [
        make_graded_text(1, 5, words=100_000),
        make_graded_text(2, 1),
        None,
        "",
        " \n",
    ]
    docs_df = documents(spark, texts).withColumns(
        {name: lit("own") for name in ("score", "tail_probability", "row")}
    )
    selected_df = grading.select(docs_df.union(docs_df), model, min_grade=3)
    assert selected_df.columns == docs_df.columns and sorted_tuples(
        selected_df, "doc_id", "score"
    ) == [(0, "own"), (0, "own")]
    assert sorted_tuples(
        grading.grade(docs_df.filter("doc_id = 2"), model), "score", "expected_grade"
    ) == [(None, 1.0)]
    assert dicts(grading.select(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("rated", "expected", "tail"),
    [([], None, 1.0), ([(0, 2)], 2.0, 1.0), ([(0, 0)], 0.0, 0.0)],
)
def test_fit_returns_constant_model_for_fewer_than_two_grades(
    spark, rated, expected, tail
):
    docs_df = documents(spark, ["some words"])
    graded_df = grading.grade(
        docs_df, grading.fit(docs_df, make_ratings_df(spark, rated))
    )
    assert sorted_tuples(graded_df, "expected_grade", "tail_probability") == [
        (expected, tail)
    ]


def test_maps_flags_to_ordinal_grades(spark):
    flags = [(0, 0), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    rows = (
        {"doc_id": doc_id, "quality": quality, "toxic": toxic}
        for doc_id, (quality, toxic) in enumerate(flags)
    )
    labels_df = frame(spark, "doc_id long, quality int, toxic int", rows)
    assert column(grading.grades_from_flags(labels_df), "grade") == [
        0,
        0,
        1,
        2,
        None,
        None,
    ]


def test_keeps_clean_and_rejects_junk_and_offensive_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings_df = grading.grades_from_flags(labels_df)
    model = grading.fit(docs_df, ratings_df.filter("doc_id % 3 != 0"))
    held_out_df = grading.grade(
        docs_df.join(ratings_df.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    pass_rates_df = held_out_df.groupBy("grade").agg(
        avg(F.round("tail_probability")).alias("share")
    )
    junk_rate, offensive_rate, clean_rate = column(
        pass_rates_df, "share", order="grade"
    )
    assert junk_rate <= 0.03 and offensive_rate <= 0.08 and clean_rate >= 0.99


def test_generalizes_from_few_ratings_to_words_with_same_stem(spark):
    def make_text(seed):
        # Synthetic offensive words share a stem, with different suffixes in each text.
        offensive_words = (
            [f"zyq{suffix}" for suffix in prose(-seed, 4).split()]
            if seed % 5 == 0
            else []
        )
        return " ".join([prose(seed, 200), *offensive_words])

    ratings = [
        (seed, grading.CLEAN if seed % 5 else grading.OFFENSIVE) for seed in range(100)
    ]
    model = grading.fit(
        documents(spark, [make_text(seed) for seed in range(100)]),
        make_ratings_df(spark, ratings),
    )
    selected_df = grading.select(
        documents(spark, [make_text(seed) for seed in range(100, 300)]), model
    )
    assert column(selected_df, "doc_id") == [
        doc_id for doc_id in range(200) if doc_id % 5
    ]
