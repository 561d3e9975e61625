"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdflow.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_personal_data_spans,
    redact_personal_data,
)
from herdflow.llm.spans import build_span_report
from tests.llm.corpora import EDGE_CASE_ROWS, documents

OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] com"),
    ("email", "ann(AT)example.org"),
    ("email", "ann dot lee at mail dot example dot com"),
    ("email", "ann＠example．com"),
    ("email", "аnn@exаmple.cоm"),
    ("email", "ann@\u200bexample.com"),
    ("email", "ann @ example.com"),
    ("email", "ann_at_example_dot_com"),
    ("email", "ann&#64;example&#x2e;com"),
    ("email", "ann&commat;example&period;com"),
    ("email", "ann%40example.com"),
    ("email", "ann arroba example punto es"),
    ("email", "ann arobase example.fr"),
    ("email", "ann (at) example (punkt) de"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "uno nueve dos punto cero punto dos punto siete"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four one one one " + "one " * 11 + "one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111-1111-one one one one-1111"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins zwei drei"),
    ("phone", "+ trois trois un neuf neuf zéro zéro un deux six quatre"),
    ("phone", "plus one five five five zero one zero zero one two three"),
    ("phone", "+١ ٥٥٥ ٠١٠‑٠١٢٣"),
]


def reference_spans(text):
    """Find PII spans with naive, unoptimized regexes, as a reference implementation."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def luhn_checksum(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and not luhn_checksum(extract_digits(m)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (KINDS[kind_index], start, end) for start, kind_index, end in sorted(matches)
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+-_ (é0", "b.c", "@b.c", "1.", "256", "41111111", " one "]
        )
    )
)
def test_plain_spans_equal_leftmost_regex_matches(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_personal_data_spans(text) if span.plain
    ] == reference_spans(text)


def test_obfuscated_spans_have_exact_source_offsets(spark):
    texts = [
        f"😀 two\u200b apples: {obfuscated}; bye" for _, obfuscated in OBFUSCATED_PII
    ]
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    actual = [
        [
            (span.kind, text[span.start : span.end])
            for span in row.spans
            if not span.plain
        ]
        for row, text in zip(rows, texts)
    ]
    assert actual == [[case] for case in OBFUSCATED_PII]


def test_redacts_obfuscated_pii_without_surrounding_context(spark):
    docs = documents(spark, enumerate(obfuscated for _, obfuscated in OBFUSCATED_PII))
    masked = [row[0] for row in docs.select(redact_personal_data("text")).collect()]
    assert masked == [f"[{kind.upper()}]" for kind, _ in OBFUSCATED_PII]


@pytest.mark.parametrize(
    "text",
    [
        "we met at noon. Then one or two left",
        "look at example.com for more",
        "she stared at the dot on the map",
        "un point de vue, dos o tres puntos",
        "follow us @example.com",
        "null " * 16,
        "a" * 200_000 + "@",
        "1" * 200_000 + ".1.1.1",
    ],
    ids=lambda text: text[:20],
)
def test_text_without_pii_has_no_spans(text):
    assert find_personal_data_spans(text) == []


def test_report_and_masking(spark):
    docs = documents(spark, [(1, "é a@b.co, 10.0.0.1 and a [at] b.co"), (2, None)])
    row = build_span_report(find_personal_data(docs), KINDS).where("doc_id = 1").first()
    plain_spans = "email:2:8,ip:10:18"
    digest = hashlib.sha256(plain_spans.encode()).hexdigest()
    assert tuple(row) == (1, 1, 1, 0, 0, digest, f"{plain_spans},email:23:34")
    masked = [row[0] for row in docs.select(redact_personal_data("text")).collect()]
    assert masked == ["é [EMAIL], [IP] and [EMAIL]", None]


def test_edge_case_rows_and_empty_table(spark):
    actual = find_personal_data(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [tuple(row) for row in actual] == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert find_personal_data(documents(spark, [])).collect() == []
