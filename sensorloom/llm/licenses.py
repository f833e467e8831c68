"""License detection using the Dice coefficient over word bigrams, with only built-in Spark functions and no shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    concat,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sensorloom.llm.columns import nested_literal, let, whole_text, with_struct_fields
from sensorloom.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARACTERS = 2**23

_MATCHES_SCHEMA = "array<struct<dice:double,license:string>>"
_EPSILON = 1e-9


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
    text: str = "text",
) -> DataFrame:
    """Add ``license`` and ``dice`` for the best match, and ``licenses``, a sorted array of all detected licenses.

    The full text and each of its paragraphs, lines and sentences are normalized and compared with ``templates``,
    a sequence of (license name, text) pairs. Each passage matches the template with the highest Dice coefficient, if
    it is at least ``threshold``; ties go to the name that sorts first. If nothing matches, as with null or empty
    texts, ``license`` and ``dice`` are null and ``licenses`` is empty.

    Two filters prune nearly all comparisons without false negatives. Length filter: bigram sets of sizes a and b can
    reach a coefficient t only if a/b is between t/(2-t) and its inverse. Prefix filter: a matching passage must
    contain at least one of the template's anchor bigrams.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    min_ratio = threshold / (2 - threshold) - _EPSILON
    prepared = _prepare_templates(docs.sparkSession, templates)
    template_array = nested_literal(
        prepared, "array<struct<license:string,bigrams:array<string>>>"
    )
    anchors = {
        anchor
        for template in prepared
        for anchor in _select_anchor_bigrams(template["bigrams"], min_ratio)
    }
    anchor_array = nested_literal(sorted(anchors), "array<string>")

    def find_best_match(passage_bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = (
                2
                * size(array_intersect(passage_bigrams, template.bigrams))
                / (size(passage_bigrams) + size(template.bigrams))
            )
            return struct(dice.alias("dice"), template.license.alias("license"))

        min_size = size(passage_bigrams) * min_ratio
        max_size = size(passage_bigrams) / min_ratio
        candidates = F.filter(
            template_array,
            lambda template: size(template.bigrams).between(min_size, max_size),
        )
        matches = F.filter(
            transform(candidates, score_template), lambda match: match.dice >= threshold
        )
        return when(arrays_overlap(passage_bigrams, anchor_array), _best(matches))

    def summarize_matches(matches: Column) -> Column:
        licenses = sort_array(array_distinct(matches.license)).alias("licenses")
        return struct(
            _best(matches).license.alias("license"),
            _best(matches).dice.alias("dice"),
            licenses,
        )

    content = whole_text(text)
    passage_matches = transform(
        _split_passages(content), lambda passage: let(bigrams(passage), find_best_match)
    )
    has_anchor = arrays_overlap(_word_bigrams(content), anchor_array)
    matches = when(has_anchor, array_compact(passage_matches)).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )
    return with_struct_fields(docs, let(matches, summarize_matches))


def bigrams(text: Column) -> Column:
    """Return the distinct word bigrams, ignoring case and punctuation and normalizing "licence" to "license"."""
    return array_distinct(_word_bigrams(text))


def _word_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        return zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: concat(a, lit(" "), b),
        )

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return let(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), to_bigrams)


def _split_passages(text: Column) -> Column:
    """Return the distinct passages: the full text and its paragraphs, lines and sentences.

    A line containing only comment markers ends a paragraph, just like a blank line.
    """
    paragraphs = split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    lines = split(text, r"\n")
    sentences = split(text, r"[.!?]\s|\n")
    return array_distinct(concat(array(text), paragraphs, lines, sentences))


def _best(matches: Column) -> Column:
    ranked = transform(
        matches,
        lambda match: struct((-match.dice).alias("order"), match.alias("match")),
    )
    return array_min(ranked).match


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute template bigrams with the same expression used for documents, for embedding in the query plan."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    df = spark.range(1, numPartitions=1).select(
        explode(nested_literal(templates, "array<array<string>>")).alias("pair")
    )
    prepared = df.select(
        df.pair[0].alias("license"), bigrams(df.pair[1]).alias("bigrams")
    )
    return [template.asDict() for template in prepared.collect() if template.bigrams]


def _select_anchor_bigrams(template_bigrams: list[str], min_ratio: float) -> list[str]:
    """Select one more bigram than a match can be missing, so every match contains at least one.

    Any subset of this size is correct; the longest bigrams are used because they are rare in unrelated text.
    """
    max_missing = len(template_bigrams) - math.ceil(len(template_bigrams) * min_ratio)
    return sorted(template_bigrams, key=len, reverse=True)[: max_missing + 1]
