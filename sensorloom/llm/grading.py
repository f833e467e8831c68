"""Text quality classifier using ordinal regression with a cumulative logit link over hashed text features.

All grades share one score s, a weighted sum of the features. Ordered thresholds map the score to grades:
P(grade >= g) = sigmoid(s - threshold_g).
"""

from array import array
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, struct, when, zeroifnull
from xxhash import xxh32_intdigest

from sensorloom.llm.batches import map_texts
from sensorloom.llm.learning import (
    BoundedCache,
    bounded_sample,
    fit_on_executor,
    full_shape,
    minimize,
    short_shape,
)

JUNK, OFFENSIVE, CLEAN = 0, 1, 2
MAX_TRAINING_ROWS = 5000

_NUM_WORD_FEATURES = 2**22
_NUM_STYLE_FEATURES = 2**12
_STEM_LENGTHS = range(3, 8)
# Pseudo-counts added to the word count so that very short texts do not produce extreme frequencies.
_WORD_PRIOR, _STYLE_PRIOR = 50, 5
_MAX_WORD_PERCENT = 1.5
# Chi-squared critical value at p = 0.05 with one degree of freedom.
_MIN_CHI_SQUARED = 3.84
_FEATURES_SCHEMA = "struct<slots:array<int>,values:array<float>>"


@dataclass(frozen=True)
class GradeModel:
    """Fitted model: ascending ``grades``, their ``thresholds``, and non-zero ``weights`` at indices ``slots``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    slots: np.ndarray
    weights: np.ndarray

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher, or 0 if the score is null."""
        threshold = (-np.inf, *self.thresholds, np.inf)[
            sum(model_grade < grade for model_grade in self.grades)
        ]
        return zeroifnull(1 / (1 + exp(threshold - score)))

    def expected_grade(self, score: Column) -> Column:
        lowest = lit(self.grades[0] if self.grades else None).cast("double")
        grade_pairs = zip(self.grades, self.grades[1:])
        return sum(
            (
                (upper - lower) * self.tail_probability(score, upper)
                for lower, upper in grade_pairs
            ),
            lowest,
        )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the ``quality`` and ``toxic`` flags (null if undetermined)."""
    is_good_quality = col("quality") != 0
    is_toxic = col("toxic") != 0
    grade = (
        when(~is_good_quality, JUNK)
        .when(is_good_quality & is_toxic, OFFENSIVE)
        .when(is_good_quality & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    l1: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
    l2: float = 0.01,
) -> GradeModel:
    """Train a model on the documents that have an integer ``grade`` in ``ratings``, sampling at most ``max_rows``.

    Ratings with a null key or grade are ignored. If a key has several ratings, the lowest is used.

    The ``l1`` penalty zeroes most word weights so that noise does not dominate the score of a long text. It applies
    as given to the word with the highest chi-squared score, and scales up for other words as their score falls.
    ``l2`` spreads weight across correlated words, since an unseen text may contain only one of them.

    With a single distinct grade, the model always predicts that grade. With no training data, the expected grade is
    null and the model rejects nothing.
    """
    labels = ratings.select(col(key).alias("doc_id"), col("grade").cast("int")).dropna()
    sample = bounded_sample(
        labels.groupBy("doc_id").agg(F.min("grade").alias("grade")), max_rows, "doc_id"
    )
    examples = docs.select(col(key).alias("doc_id"), col(text).alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    extractor = _FeatureExtractor()
    features = examples.select(
        "doc_id",
        "grade",
        map_texts(extractor.of_texts, "text", _FEATURES_SCHEMA).alias("x"),
    )
    return GradeModel(
        **fit_on_executor(
            features, lambda table: vars(_fit(table.sort_by("doc_id"), l1, l2))
        )
    )


def grade(
    docs: DataFrame, model: GradeModel, min_grade: int = CLEAN, text: str = "text"
) -> DataFrame:
    """Add ``score``, ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Null texts and texts without words get a null score, the lowest grade and probability 0.
    """
    extractor = _FeatureExtractor()

    def score_texts(texts: list[str]) -> list[float | None]:
        weights = np.zeros(_NUM_WORD_FEATURES + _NUM_STYLE_FEATURES)
        weights[model.slots] = model.weights
        return [
            weights[slots] @ values if len(slots) else None
            for slots, values in extractor.of_texts(texts)
        ]

    score = col("score")
    return docs.withColumn("score", map_texts(score_texts, text, "double")).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": model.tail_probability(score, min_grade),
        }
    )


def select(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that reach ``min_grade`` with at least ``min_probability``, preserving the schema."""
    graded = grade(
        docs.select(struct("*").alias("row"), col(text).alias("text")), model, min_grade
    )
    return graded.filter(col("tail_probability") >= min_probability).select("row.*")


class _FeatureExtractor:
    """Encode texts as sparse vectors of word, stem and word shape frequencies, plus repetition features."""

    def __init__(self):
        shape_slots = BoundedCache(
            lambda shape: 2
            + xxh32_intdigest(short_shape(shape).encode()) % (_NUM_STYLE_FEATURES - 2)
        )

        def hash_term(term: str) -> int:
            return (
                _NUM_STYLE_FEATURES
                + xxh32_intdigest(term.encode()) % _NUM_WORD_FEATURES
            )

        def encode_word(word: str) -> bytes:
            normalized = word.strip(punctuation).lower()
            stem_slots = [
                hash_term(f"{normalized[:size]} ") if len(normalized) >= size else 0
                for size in _STEM_LENGTHS
            ]
            return array(
                "i", [shape_slots[full_shape(word)], hash_term(normalized), *stem_slots]
            ).tobytes()

        self._slots = BoundedCache(encode_word)

    def of_texts(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [self._of_words(text.split()) for text in texts]

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.float32)
        word_slots = np.frombuffer(
            b"".join(map(self._slots.__getitem__, words)), np.intc
        ).reshape(len(words), -1)
        slots, counts = np.unique(word_slots[word_slots > 0], return_counts=True)
        _, word_counts = np.unique(word_slots[:, 1], return_counts=True)
        slots = np.append([0, 1], slots)
        counts = np.append(
            [len(words) - len(word_counts), word_counts.max() - 1], counts
        )
        freqs = counts / (
            len(words)
            + np.where(slots < _NUM_STYLE_FEATURES, _STYLE_PRIOR, _WORD_PRIOR)
        )
        values = np.where(
            slots < _NUM_STYLE_FEATURES,
            10 * freqs,
            np.minimum(100 * freqs, _MAX_WORD_PERCENT),
        )
        return slots.astype(np.int32), values.astype(np.float32)


class _Sparse(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per text and ``width`` feature columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def with_columns(self, column_mask: np.ndarray) -> "_Sparse":
        mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return _Sparse(
            self.rows[mask],
            new_indices[self.columns[mask]],
            self.values[mask],
            int(column_mask.sum()),
        )


def _fit(table: pa.Table, l1: float, l2: float) -> GradeModel:
    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(tuple(grades.tolist()), (), np.zeros(0, int), np.zeros(0))
    slots, values = (pc.struct_field(table["x"], name) for name in ("slots", "values"))
    encoded = pc.list_flatten(slots).combine_chunks().dictionary_encode()
    rows = np.repeat(
        np.arange(len(labels), dtype=np.int32), pc.list_value_length(slots).to_numpy()
    )
    matrix = _Sparse(
        rows,
        encoded.indices.to_numpy(),
        pc.list_flatten(values).to_numpy(),
        len(encoded.dictionary),
    )

    all_slots = encoded.dictionary.to_numpy()
    chi2 = _chi_squared_scores(matrix, labels)
    selected = (all_slots < _NUM_STYLE_FEATURES) | (chi2 >= _MIN_CHI_SQUARED)
    slots, chi2 = all_slots[selected], chi2[selected]
    is_word = slots >= _NUM_STYLE_FEATURES
    penalties = np.full(len(slots), float(l1))
    penalties[is_word] *= chi2[is_word].max(initial=0) / chi2[is_word]
    weights, thresholds = _fit_ordinal_regression(
        matrix.with_columns(selected), labels, penalties, l2 * is_word
    )
    nonzero = np.flatnonzero(weights)
    return GradeModel(
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
        slots[nonzero],
        weights[nonzero],
    )


def _chi_squared_scores(matrix: _Sparse, labels: np.ndarray) -> np.ndarray:
    """Return each feature's highest chi-squared score (sample size times squared correlation) over adjacent grades."""
    means = []
    within_ss = []
    class_sizes = np.bincount(labels)[:, None]
    for label, size in enumerate(class_sizes):
        in_class = (labels == label)[matrix.rows]
        columns = matrix.columns[in_class]
        values = matrix.values[in_class].astype(float)
        means.append(np.bincount(columns, values, matrix.width) / size)
        within_ss.append(
            np.bincount(columns, values**2, matrix.width) - size * means[-1] ** 2
        )
    between_ss = np.diff(means, axis=0) ** 2 / (
        1 / class_sizes[1:] + 1 / class_sizes[:-1]
    )
    total_ss = np.maximum(
        between_ss + within_ss[1:] + within_ss[:-1], np.finfo(np.float32).eps
    )
    return ((class_sizes[1:] + class_sizes[:-1]) * between_ss / total_ss).max(axis=0)


def _fit_ordinal_regression(
    matrix: _Sparse, labels: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with per-feature ``l1`` and ``l2`` penalties.

    Thresholds are parameterized as the first threshold followed by the log of each gap, which keeps them ordered.
    """
    n_thresholds, (rows, columns, values, n_features) = labels.max(), matrix

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def gradient(params: np.ndarray) -> np.ndarray:
        active = np.flatnonzero((params[n_thresholds:] != 0)[columns])
        scores = np.bincount(
            rows[active],
            values[active] * params[n_thresholds:][columns[active]],
            len(labels),
        )
        edges = np.array([-np.inf, *decode_thresholds(params), np.inf])
        p_below = _sigmoid(edges[labels] - scores)
        p_above = _sigmoid(scores - edges[labels + 1])
        gap_term = (np.exp(-np.diff(edges)) / -np.expm1(-np.diff(edges)))[labels]
        edge_grad = (
            np.bincount(labels, p_below + gap_term)[1:]
            - np.bincount(labels, p_above + gap_term)[:-1]
        )
        threshold_grad = np.cumsum(edge_grad[::-1])[::-1] * np.exp(
            [0, *params[1:n_thresholds]]
        )
        weight_grad = (
            np.bincount(columns, values * (p_above - p_below)[rows], n_features)
            + l2 * params[n_thresholds:]
        )
        return np.concatenate([threshold_grad, weight_grad])

    fitted = minimize(
        gradient,
        np.zeros(n_thresholds + n_features),
        np.append(np.zeros(n_thresholds), l1),
        steps=200,
    )
    return fitted[n_thresholds:], decode_thresholds(fitted)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
