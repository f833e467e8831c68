import pytest
from pyspark.sql.functions import lit

from sensorloom.llm.fingerprints import fingerprint_to_hex, likeness, with_fingerprints
from tests.llm.support import column, documents, prose
from tests.support import dicts, frame


def shingle_jaccard(*texts):
    def extract_lz_phrases(text):
        phrases, start = set(), 0
        for stop in range(1, len(text) + 1):
            if text[start:stop] not in phrases:
                phrases.add(text[start:stop])
                start = stop
        return phrases

    a, b = map(extract_lz_phrases, texts)
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, size):
    rows = ({"doc_id": doc_id, "a": a, "b": b} for doc_id, (a, b) in enumerate(pairs))
    fingerprints_df = with_fingerprints(
        frame(spark, "doc_id long, a string, b string", rows),
        {"a": "a", "b": "b"},
        size,
    )
    return column(
        fingerprints_df.withColumn("likeness", likeness("a", "b", size)), "likeness"
    )


def test_similarity_is_exact_for_small_phrase_sets_and_approximate_for_large(spark):
    text = prose(1, 600)
    pairs = [
        (text, other)
        for other in (text, text[:2400] + prose(2, 150), prose(3, 600), "ÄÖ😀" * 99)
    ]
    pairs.append(("aab", "ab"))
    expected = [shingle_jaccard(*pair) for pair in pairs]
    assert estimate_similarities(spark, pairs, 10_000) == pytest.approx(expected)
    assert estimate_similarities(spark, pairs, 128) == pytest.approx(expected, abs=0.12)


def test_treats_null_as_empty_and_does_not_truncate_long_text(spark):
    long_text = prose(1, 100_000)
    pairs = [(None, ""), ("", "a"), (long_text, long_text + long_text.upper())]
    both_empty, one_empty, extended = estimate_similarities(spark, pairs, 128)
    assert (both_empty, one_empty) == (1.0, 0.0) and 0.3 < extended < 0.7


def test_fingerprints_are_deterministic_across_partitions(spark):
    docs_df = documents(spark, [prose(1, 500), "abc", None]).withColumn(
        "fingerprint", lit(1)
    )
    fingerprints_df = with_fingerprints(
        docs_df.union(docs_df).repartition(4)
    ).withColumn("hex", fingerprint_to_hex("fingerprint"))
    hex_values = column(fingerprints_df, "hex")
    assert hex_values[::2] == hex_values[1::2] and [
        len(value) for value in hex_values[::2]
    ] == [1024, 24, 0]
    assert dicts(with_fingerprints(documents(spark, []))) == []
