"""Text spans detected by scanners, with helpers to sort, redact and report them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Code point range ``[start, end)``. ``plain`` is true if a pattern matched the raw text."""

    kind: str
    start: int
    end: int
    plain: bool


SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by ``kinds`` order, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def masked(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with placeholders such as ``[EMAIL]``, merging overlapping spans."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build one audit row per document without exposing any matched text.

    Each row has the count of plain spans per kind, a digest of the plain spans' positions, and the
    positions of all spans as comma-separated ``kind:start:end`` entries.
    """

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: span.plain)
    return detections.select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
