"""PII detection for plain or obfuscated email addresses, IP addresses, card and phone numbers.

The detectors run on the original text and again on its ``NormalisedText`` form, which resolves
homoglyphs, spelled-out digits and "at" or "dot" obfuscation. Matches found only in the second pass
are mapped back to source offsets. No shuffle is required.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.llm.deobfuscation import OBFUSCATION_PREFILTER, NormalisedText
from herdflow.llm.spans import SPANS_TYPE, Span, sort_spans, masked
from herdflow.llm.tasks import apply_text_udf

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicate and null ids.

    Spans (see ``Span``) are sorted by start, then by ``KINDS`` order; spans of different kinds may
    overlap. Null or empty text has no spans.
    """
    spans = apply_text_udf(
        lambda texts: pa.array(_scan(texts), SPANS_TYPE), SPANS_TYPE, "text"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(text: Column | str) -> Column:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(masked, texts.to_pylist(), _scan(texts)), pa.string())

    return F.when(F.isnotnull(text), apply_text_udf(redact_batch, pa.string(), text))


def find_personal_data_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = {match: Span(*match, plain=True) for match in _find_identifiers(text)}
    normalised = NormalisedText(text)
    for kind, start, end in (
        _find_identifiers(normalised.text) if normalised.text != text else ()
    ):
        source_start, source_end = normalised.source_span(start, end)
        deobfuscated = normalised.text[start:end]
        # A single repeated word, such as a run of "null", is not an obfuscated number.
        if text[source_start:source_end] != deobfuscated and len(set(deobfuscated)) > 1:
            spans.setdefault(
                (kind, source_start, source_end),
                Span(kind, source_start, source_end, plain=False),
            )
    return sort_spans(spans.values(), KINDS)


def _scan(texts: pa.Array) -> list[list[Span]]:
    # Prefilter: every identifier contains a digit, an at sign or an obfuscated form of one.
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_PREFILTER}"
    ).to_pylist()
    return [
        find_personal_data_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from (("email", *span) for span in _find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by extending domains leftward. Matching local parts first is quadratic."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15
