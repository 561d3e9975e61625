"""Credential detection using fixed patterns and formats learned from labelled credentials.

Each kind of credential is modelled by a probabilistic automaton. Every long token in the corpus is
scored by its likelihood ratio against a background model of the corpus's own tokens. This also
detects credentials with no preceding keyword. The documents are never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.automata import END_SYMBOL, ALPHABET_SIZE, Automaton
from herdflow.llm.sampling import hash_sample
from herdflow.llm.spans import SPANS_TYPE, Span, sort_spans, masked
from herdflow.llm.tasks import (
    Batches,
    rebatch_by_size,
    sum_vectors,
    apply_text_udf,
    select_texts,
)
from herdflow.llm.words import Words, byte_class, expand_ranges

_KEYWORD = "password|passwd|secret|token|api_?key"
# Maps each kind to a pattern that captures the credential, and the credential's minimum length.
PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai:{_KEYWORD})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
KINDS = tuple(PATTERNS)
_CREDENTIAL_PREFILTER = f"(?i:{_KEYWORD})|AKIA|[0-9a-f]{{32}}"

# Tokens are maximal runs of these characters, both when learning formats and when scanning.
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
MIN_TOKEN_LENGTH = 16
MAX_EXAMPLE_LENGTH = 256
_TOKEN_BYTES = byte_class(TOKEN_CHARACTER.encode())
_CREDENTIALS_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))


class CredentialFormat(NamedTuple):
    """Learned automaton and length bounds for one kind of credential."""

    kind: str
    automaton: Automaton
    shortest: int
    longest: int


@dataclass(frozen=True)
class SecretScanner:
    """Flags tokens whose format-to-background likelihood ratio is at least ``2 ** least_bits``."""

    formats: tuple[CredentialFormat, ...]
    usual_tokens: Automaton
    least_bits: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        max_per_kind: int = 1000,
        least_bits: float = 10.0,
    ) -> "SecretScanner":
        """Fit the formats on ``credentials`` and the background token model on all ``docs``.

        ``credentials`` has ``kind`` and ``value``, and defaults to ``extract_credentials(docs)``.
        Rows with nulls are ignored, and at most ``max_per_kind`` distinct tokens of each kind are
        used. With no training tokens, the scanner only applies the fixed patterns.
        """
        credentials = extract_credentials(docs) if credentials is None else credentials
        token = F.explode(
            F.regexp_extract_all("value", F.lit(f"{TOKEN_CHARACTER}+"), 0)
        )
        tokens = credentials.select("kind", token.alias("token")).dropna()
        valid_tokens = tokens.where(
            F.length("token").between(MIN_TOKEN_LENGTH, MAX_EXAMPLE_LENGTH)
        )
        examples = materialize(valid_tokens.distinct(), "credentials")
        formats = []
        for kind, count in sorted(examples.groupBy("kind").count().collect()):
            sample = hash_sample(
                examples.where(F.col("kind") == kind), max_per_kind, "token", count
            )
            values = [row.token.encode() for row in sample.collect()]
            lengths = [len(value) for value in values] or [0]
            formats.append(
                CredentialFormat(
                    kind, Automaton.learn(values), min(lengths), max(lengths)
                )
            )
        bigram_counts = sum_vectors(
            select_texts(docs), _count_symbol_bigrams, ALPHABET_SIZE**2
        )
        return cls(
            tuple(formats), Automaton.from_pair_counts(bigram_counts), least_bits
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, including duplicate and null ids.

        Plain spans are the leftmost matches of each pattern. A token outside them is reported
        under its most likely format, with ties broken by name. Spans are sorted by start, then
        by ``KINDS`` order. Null or empty text has no spans.
        """
        spans = apply_text_udf(
            lambda texts: pa.array(self._scan(texts), SPANS_TYPE), SPANS_TYPE, "text"
        )
        return docs.select("doc_id", spans.alias("spans"))

    def without_secrets(self, text: Column | str) -> Column:
        """Replace each detected span with a placeholder such as ``[HEX]``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(masked, texts.to_pylist(), self._scan(texts)), pa.string()
            )

        return F.when(
            F.isnotnull(text), apply_text_udf(redact_batch, pa.string(), text)
        )

    def _scan(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_text = [
            [Span(kind, *m.span(), True) for kind, m in matches]
            for matches in _matches(texts)
        ]
        for text_index, span in self._formatted_tokens(texts):
            spans_by_text[text_index].append(span)
        kinds = [*KINDS, *(fmt.kind for fmt in self.formats)]
        return [
            sort_spans(_drop_covered_spans(spans), kinds) for spans in spans_by_text
        ]

    def _formatted_tokens(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        words, starts, ends = _find_candidate_tokens(texts)
        log_likelihoods = np.full((len(self.formats), len(starts)), -np.inf)
        for row, (_, automaton, min_length, max_length) in zip(
            log_likelihoods, self.formats
        ):
            eligible = np.flatnonzero(
                (ends - starts >= min_length) & (ends - starts <= max_length)
            )
            row[eligible] = automaton.log_likelihoods(
                words.data, starts[eligible], ends[eligible]
            )
        best_scores = log_likelihoods.max(axis=0, initial=-np.inf)
        candidates = np.flatnonzero(np.isfinite(best_scores))
        background_scores = self.usual_tokens.log_likelihoods(
            words.data, starts[candidates], ends[candidates]
        )
        # Subtract UTF-8 continuation bytes to convert byte offsets to code point offsets.
        continuations = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
        )
        for token_index in candidates[
            best_scores[candidates] - background_scores >= self.least_bits
        ]:
            text_index = (
                np.searchsorted(words.text_bounds, starts[token_index], "right") - 1
            )
            byte_offsets = np.array(
                [words.text_bounds[text_index], starts[token_index], ends[token_index]]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuations, byte_offsets)
            ).tolist()
            kind = self.formats[log_likelihoods[:, token_index].argmax()].kind
            yield text_index, Span(kind, start - text_start, end - text_start, False)


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every credential matched by the fixed patterns."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[(k, m[1]) for k, m in matches] for matches in _matches(texts)],
            _CREDENTIALS_TYPE,
        )

    return docs.select(
        F.inline(apply_text_udf(extract_batch, _CREDENTIALS_TYPE, "text"))
    )


def _matches(texts: pa.Array) -> Iterator[list[tuple[str, re.Match]]]:
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _CREDENTIAL_PREFILTER).to_pylist()
    ):
        yield [
            (kind, match)
            for kind, (pattern, min_length) in (
                PATTERNS.items() if is_candidate else ()
            )
            for match in pattern.finditer(text.as_py())
            if len(match[1]) >= min_length
        ]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    """Drop learned-format spans that are contained in a fixed-pattern span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, not span.plain)):
        if span.plain or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _find_candidate_tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words.split(texts, _TOKEN_BYTES)
    candidates = np.flatnonzero(words.ends - words.starts >= MIN_TOKEN_LENGTH)
    return words, words.starts[candidates], words.ends[candidates]


def _count_symbol_bigrams(batches: Batches) -> Iterator[np.ndarray]:
    """Count symbol bigrams in candidate tokens. ``END_SYMBOL`` also marks the start of a token."""
    for batch in rebatch_by_size(batches):
        words, starts, ends = _find_candidate_tokens(batch["text"])
        lengths = ends - starts + 1
        symbols = np.frombuffer(words.data, np.uint8)[
            expand_ranges(starts, lengths)
        ].astype(np.int64)
        symbols[np.cumsum(lengths) - 1] = END_SYMBOL
        yield np.bincount(
            np.roll(symbols, 1) * ALPHABET_SIZE + symbols, minlength=ALPHABET_SIZE**2
        )
