"""PII detection and redaction using validated regex matches, plus a conditional random field for what they miss."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.llm.batches import map_texts
from sensorloom.llm.crf import Tagger
from sensorloom.llm.learning import bounded_sample, fit_on_executor
from sensorloom.llm.spans import SPANS_SCHEMA, Span, masked

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 5000

# The email and IP patterns consume their prefix even if the optional group fails, which keeps the scan linear.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on up to ``max_examples`` sampled sentences with ``text`` and ``spans`` (kind, start, end).

    Null texts and incomplete spans are skipped, and null ``spans`` are treated as empty. If the training data has
    no spans, the tagger detects nothing.
    """

    def parse_valid_spans(spans: list | None) -> list[Span]:
        parsed = (
            Span(span["kind"], span["start"], span["end"])
            for span in spans or []
            if span
        )
        return [span for span in parsed if None not in span]

    def fit(table: pa.Table) -> dict:
        return vars(
            Tagger.train(
                [
                    (row["text"], parse_valid_spans(row["spans"]))
                    for row in table.sort_by("text").to_pylist()
                ]
            )
        )

    sample = bounded_sample(
        examples.select("text", "spans").dropna(subset="text"), max_examples, "text"
    )
    return Tagger(**fit_on_executor(sample, fit))


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans in the full text, sorted by kind (``PATTERN_KINDS`` first) and start.

    Regexes detect email addresses, IPv4 addresses, card numbers that pass the Luhn check, and international phone
    numbers. A span from the tagger is added unless it is contained in a regex match or overlaps one of the same kind.
    Null and empty texts have no spans.
    """
    return docs.withColumn(
        "personal_data",
        map_texts(lambda texts: _find_all_spans(texts, tagger), text, SPANS_SCHEMA),
    )


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace the spans ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Null texts become empty strings.
    """
    return docs.withColumn(
        text,
        map_texts(
            lambda texts: map(masked, texts, _find_all_spans(texts, tagger)),
            text,
            "string",
        ),
    )


def _find_all_spans(texts: list[str], tagger: Tagger) -> Iterator[list[Span]]:
    kind_order = {kind: index for index, kind in enumerate(PATTERN_KINDS)}
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        matches_by_kind = _find_pattern_spans(text)
        spans = [
            span
            for span in tagger_spans
            if not any(_is_covered(span, matches) for matches in matches_by_kind)
        ]
        spans += [span for matches in matches_by_kind for span in matches]
        yield sorted(
            spans,
            key=lambda span: (
                kind_order.get(span.kind, len(kind_order)),
                span.kind,
                span.start,
            ),
        )


def _is_covered(span: Span, matches: list[Span]) -> bool:
    """Return whether ``matches``, which must be sorted and of a single kind, already cover ``span``."""
    index = bisect_left(matches, span.end, key=attrgetter("start"))
    if index == 0:
        return False
    match = matches[index - 1]
    return (
        match.end > span.start
        if match.kind == span.kind
        else match.start <= span.start and span.end <= match.end
    )


def _find_pattern_spans(text: str) -> list[list[Span]]:
    """Return one list of validated regex matches for each of ``PATTERN_KINDS``."""
    emails = (
        (match for match in _EMAIL_PATTERN.finditer(text) if match[1])
        if "@" in text
        else ()
    )
    ip_addresses = (
        match
        for match in _IP_PATTERN.finditer(text)
        if match[1] and all(map(_is_octet, match[0].split(".")))
    )
    cards = (
        match
        for match in _CARD_PATTERN.finditer(text)
        if _is_valid_card_number(_digits(match[0]))
    )
    phones = (
        match
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_digits(match[0])) <= 15
    )
    matches_by_kind = zip(PATTERN_KINDS, (emails, ip_addresses, cards, phones))
    return [
        [Span(kind, *match.span()) for match in matches]
        for kind, matches in matches_by_kind
    ]


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    checksum = sum(digits[-1::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0
