import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sensorloom.llm.mixing import MixConfig, mix, schedule, source_weights
from tests.support import dicts, frame, sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SOURCE_TOTALS = {"web": 9000, "books": 700, "code": 150, None: 150}


def weights(spark, config, token_totals=SOURCE_TOTALS):
    totals_df = frame(
        spark,
        "source string, n_tokens long",
        ({"source": k, "n_tokens": n} for k, n in token_totals.items()),
    )
    return {row["source"]: row for row in dicts(source_weights(totals_df, config))}


def normalized_entropy(rows_by_source):
    return -sum(
        row["weight"] * math.log(row["weight"]) for row in rows_by_source.values()
    ) / math.log(len(rows_by_source))


def test_uses_largest_exponent_that_meets_target_entropy(spark):
    rows_by_source = weights(spark, MixConfig(target_entropy=0.8))
    raw_weights = {
        source: total ** rows_by_source["web"]["exponent"]
        for source, total in SOURCE_TOTALS.items()
    }
    assert normalized_entropy(rows_by_source) == pytest.approx(0.8)
    for source, raw_weight in raw_weights.items():
        assert rows_by_source[source]["weight"] == pytest.approx(
            raw_weight / sum(raw_weights.values())
        )
    assert weights(spark, MixConfig(target_entropy=0.1))["web"]["exponent"] == 1
    assert (
        weights(spark, MixConfig(target_entropy=1), {"only": 5})["only"]["weight"] == 1
    )


@pytest.mark.parametrize("target_entropy", [None, 0.99])
def test_max_epochs_is_exact_and_takes_precedence_over_target_entropy(
    spark, target_entropy
):
    rows_by_source = weights(
        spark, MixConfig(target_entropy, max_epochs=3, budget_share=0.5)
    )
    assert (
        rows_by_source["code"]["budget"] == 3 * SOURCE_TOTALS["code"]
        and normalized_entropy(rows_by_source) < 0.99
    )


@pytest.mark.parametrize(
    "settings", [{}, {"target_entropy": 2}, {"max_epochs": 1, "budget_share": 2}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_schedule_meets_token_budgets_with_block_shuffled_epochs(spark):
    sources = ["web"] * 900 + ["books"] * 70 + [None] * 30
    rows = (
        {"doc_id": doc_id, "source": source, "text": "w " * (1 + doc_id % 19)}
        for doc_id, source in enumerate(sources)
    )
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows)
    config = MixConfig(target_entropy=0.8)
    samples = dicts(schedule(docs_df, config), "position", "source")
    total_tokens = sum(1 + doc_id % 19 for doc_id in range(len(sources)))
    for source in set(sources):
        source_samples = [sample for sample in samples if sample["source"] == source]
        budget = round(source_samples[0]["weight"] * total_tokens)
        tokens_used = 0
        for sample in source_samples:
            assert sample["position"] == pytest.approx(
                (tokens_used + sample["n_tokens"] / 2) / budget
            )
            tokens_used += sample["n_tokens"]
        assert abs(tokens_used - budget) <= 19 / 2
        counts_by_doc = Counter(sample["doc_id"] for sample in source_samples)
        counts = [
            counts_by_doc[doc_id]
            for doc_id in range(len(sources))
            if sources[doc_id] == source
        ]
        assert max(counts) - min(counts) <= 1
        block_keys = [(sample["epoch"], sample["block"]) for sample in source_samples]
        assert sum(a != b for a, b in zip(block_keys, block_keys[1:])) + 1 == len(
            set(block_keys)
        )
    first_epoch, second_epoch = (
        [s["doc_id"] for s in samples if (s["source"], s["epoch"]) == (None, epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert (
        dicts(schedule(docs_df.repartition(5), config), "position", "source") == samples
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "b", " "),
        (None, None, "p q r s"),
    ]
    docs_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        (dict(zip(("doc_id", "source", "text"), row)) for row in rows),
    )
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("weight", "row", "epoch")}
    )
    mixed_df = mix(docs_df, MixConfig(target_entropy=1))
    assert sorted_tuples(mixed_df, "doc_id", "weight", "row", "epoch") == [
        (doc_id, "own", "own", 0) for doc_id in (None, 1, 1)
    ]
    assert dicts(mix(docs_df.limit(0), MixConfig(max_epochs=2))) == []
