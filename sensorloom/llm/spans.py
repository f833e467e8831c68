"""Text spans for detection results. Offsets are zero-based code point indices, and the end is exclusive."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,evidence:string>>"
PATTERN_EVIDENCE = "pattern"


class Span(NamedTuple):
    """A detected span. ``evidence`` records the detection method: a pattern match, a model or a format parser."""

    kind: str
    start: int
    end: int
    evidence: str = PATTERN_EVIDENCE


def masked(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def summary_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return audit columns that summarize ``spans`` without exposing the matched text.

    ``n_<kind>`` counts the pattern matches and ``base_sha256`` hashes their list, so that scans can be compared
    regardless of other detections. ``spans`` lists all detections as ``kind:start:end``.
    """
    pattern_matches = F.filter(spans, lambda span: span.evidence == PATTERN_EVIDENCE)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: Column) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *map(count_matches, kinds),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
