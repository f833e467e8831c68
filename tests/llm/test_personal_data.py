"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorloom.llm import queries
from sensorloom.llm.crf import viterbi
from sensorloom.llm.personal_data import find_personal_data, redact, train_tagger
from sensorloom.llm.personal_data_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_examples,
)
from tests.llm.support import column, documents, prose
from tests.support import dicts, frame


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def reference_matches(text):
    def extract_digits(value):
        return re.sub(r"\D", "", value)

    def is_luhn_valid(number):
        return (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"@.. -+_(ab19😀\n",
        "4111111111111111",
        "10.0.",
        "256",
        "007",
        "x@y.z",
        "+49 30 ",
        "12345",
        "٣",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(1500))]
    spans_per_doc = column(
        find_personal_data(documents(spark, texts), tagger), "personal_data"
    )
    pattern_spans = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["evidence"] == "pattern"]
        for spans in spans_per_doc
    ]
    assert pattern_spans == [reference_matches(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_tagger_precision_and_recall_on_held_out_sentences(spark, tagger):
    rows = dicts(generate_synthetic_examples(spark, 500, seed=99))
    expected = {
        (index, *span.values())
        for index, row in enumerate(rows)
        for span in row["spans"]
    }
    spans_per_doc = tagger.spans([row["text"] for row in rows])
    predicted = {
        (index, *span[:3])
        for index, spans in enumerate(spans_per_doc)
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redact_masks_tagger_only_spans_and_preserves_non_pii_numbers(spark, tagger):
    non_pii_text = (
        "In 2019 Version 1.2.3 cost $45.99, or 1,200 points. See Table 4 on 2020-01-05."
    )
    long_line = prose(1, 30_000)
    cases = {
        "😀 Ask Dr. Vela Quorn, or call (555) 010-4477.": "😀 Ask Dr. [NAME], or call [PHONE].",
        "Write to vela [at] example.org\nor v.q@example.org!": "Write to [EMAIL]\nor [EMAIL]!",
        "Paid with 1234567812345678 under 000-12-3456": "Paid with [CARD] under [NATIONAL_ID]",
        f"{long_line} 192.0.2.7": f"{long_line} [IP]",
        "a" * 300_000
        + "@ "
        + "7" * 300_000
        + "x": "a" * 300_000
        + "@ "
        + "7" * 300_000
        + "x",
        non_pii_text: non_pii_text,
        None: "",
    }
    assert column(redact(documents(spark, list(cases)), tagger), "text") == list(
        cases.values()
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 6, 2])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))

    def score_path(sequence, tags):
        return sequence[range(len(tags)), tags].sum() + sum(
            transitions[a, b] for a, b in pairwise((0, *tags, 0))
        )

    sequences = np.split(emissions, np.cumsum(lengths)[:-1])
    best_paths = [
        max(
            product(range(3), repeat=len(sequence)),
            key=lambda tags: score_path(sequence, tags),
        )
        for sequence in sequences
    ]
    assert viterbi(emissions, transitions, lengths).tolist() == [
        tag for tags in best_paths for tag in tags
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [{"text": None}, {"text": "just words"}, {"text": "a b", "spans": [None, {}]}],
    ],
)
def test_tagger_trained_without_labels_returns_no_spans(spark, rows):
    assert train_tagger(frame(spark, EXAMPLE_SCHEMA, rows)).spans(
        ["call 555-010-4477", ""]
    ) == [[], []]


def test_handles_duplicates_column_collisions_and_empty_input(spark, tagger):
    docs_df = documents(spark, ["a@b.cd"]).withColumn("personal_data", lit(1))
    span = {"kind": "email", "start": 0, "end": 6, "evidence": "pattern"}
    assert column(
        find_personal_data(docs_df.union(docs_df), tagger), "personal_data"
    ) == [[span], [span]]
    assert dicts(find_personal_data(documents(spark, []), tagger)) == []


def test_personal_data_scan_reports_all_matches_and_ignores_plain_text(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in dicts(queries.read_corpus_table(spark, data_dir, "documents"))
    }
    rows = dicts(queries.personal_data_scan(spark, data_dir))
    assert len(rows) == len(texts_by_id)
    for row in rows:
        matches = reference_matches(texts_by_id[row["doc_id"]])
        serialized_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row["n_card"] == sum(kind == "card" for kind, _, _ in matches)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9@]", texts_by_id[row["doc_id"]])
