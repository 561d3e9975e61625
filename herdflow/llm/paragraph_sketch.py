"""Document fingerprints from which the paragraph-level diff of two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Its size is fixed regardless of text length. Subtracting two fingerprints
cancels the shared paragraphs, and peeling decodes the remaining ones.

A paragraph is a non-blank line with surrounding whitespace stripped. Paragraphs are treated as a
multiset: duplicates count, but order doesn't matter.
"""

import base64
import struct
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from operator import sub, xor

import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from herdflow.llm.tasks import apply_text_udf

# Each digest maps to one cell per row. A fingerprint can decode about 12 differences.
SKETCH_ROWS = 3
FINGERPRINT_WIDTH = 8

_DIFFERENCE_FIELDS = {
    "removed": pa.list_(pa.string()),
    "added": pa.list_(pa.string()),
    "likeness": pa.float64(),
    "cells": pa.int32(),
}
DIFFERENCE_TYPE = pa.struct(_DIFFERENCE_FIELDS)
COMPARISON_TYPE = pa.struct(
    {"old": pa.string(), "new": pa.string(), **_DIFFERENCE_FIELDS}
)
_HASHES_STRUCT = struct.Struct(f"<{1 + SKETCH_ROWS}I")


def fingerprint(text: Column | str) -> Column:
    """Return the text's deterministic sketch in base64. Null is treated as blank text."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sketches = (Sketch.of(hash_paragraphs(text)) for text in texts.to_pylist())
        return pa.array(map(str, sketches), pa.string())

    return apply_text_udf(sketch_batch, pa.string(), text)


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Compare two versions by their sketches, doubling the sketch width until decoding succeeds.

    Returns a struct of the fingerprints ``old`` and ``new``, the sorted hex digests of the
    ``removed`` and ``added`` paragraphs, ``likeness`` (Jaccard similarity, or 1 if neither text has
    paragraphs), and the number of ``cells`` required. Each row is compared independently.
    """

    def compare_batch(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_compare, old_texts.to_pylist(), new_texts.to_pylist())),
            COMPARISON_TYPE,
        )

    return apply_text_udf(compare_batch, COMPARISON_TYPE, old, new)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compare two versions as in ``compare_texts``, using only their stored fingerprints.

    Returns null if either is null, or if the diff is too large to decode without the texts.
    """

    def compare_batch(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        pairs = zip(old_fingerprints.to_pylist(), new_fingerprints.to_pylist())
        diffs = [
            Sketch.parse(a).changes_to(Sketch.parse(b)) if a and b else None
            for a, b in pairs
        ]
        return pa.array(diffs, DIFFERENCE_TYPE)

    return apply_text_udf(compare_batch, DIFFERENCE_TYPE, old, new)


def hash_paragraphs(text: str) -> list[int]:
    """Return a 64-bit digest per paragraph. Duplicate paragraphs get distinct digests."""
    counts = Counter(filter(None, map(str.strip, text.split("\n"))))
    return [
        xxh3_64_intdigest(line, seed)
        for line, count in counts.items()
        for seed in range(count)
    ]


def _compare(old_text: str, new_text: str) -> tuple:
    digest_lists = hash_paragraphs(old_text), hash_paragraphs(new_text)
    old, new = map(Sketch.of, digest_lists)
    fingerprints = str(old), str(new)
    while (changes := old.changes_to(new)) is None:
        old, new = [Sketch.of(digests, 2 * old.width) for digests in digest_lists]
    return *fingerprints, *changes


@dataclass(frozen=True)
class Sketch:
    """Invertible Bloom lookup table storing a count, digest XOR and checksum XOR per cell."""

    counts: list[int]
    digests: list[int]
    checksums: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], width: int = FINGERPRINT_WIDTH) -> "Sketch":
        sketch = cls(
            [0] * (SKETCH_ROWS * width),
            [0] * (SKETCH_ROWS * width),
            [0] * (SKETCH_ROWS * width),
        )
        for digest in digests:
            sketch._add(digest, 1)
        return sketch

    @classmethod
    def parse(cls, encoded: str) -> "Sketch":
        packed = base64.b64decode(encoded)
        num_cells = len(packed) // struct.calcsize(_get_struct_format(1))
        values = list(struct.unpack(_get_struct_format(num_cells), packed))
        return cls(
            values[:num_cells], values[num_cells:-num_cells], values[-num_cells:]
        )

    def __str__(self) -> str:
        values = self.counts + self.digests + self.checksums
        return base64.b64encode(
            struct.pack(_get_struct_format(len(self.counts)), *values)
        ).decode()

    def __sub__(self, other: "Sketch") -> "Sketch":
        return Sketch(
            list(map(sub, self.counts, other.counts)),
            list(map(xor, self.digests, other.digests)),
            list(map(xor, self.checksums, other.checksums)),
        )

    @property
    def width(self) -> int:
        return len(self.counts) // SKETCH_ROWS

    def changes_to(
        self, new: "Sketch"
    ) -> tuple[list[str], list[str], float, int] | None:
        """Return the ``DIFFERENCE_TYPE`` fields, or None if the diff is too large to decode."""
        decoded = (self - new)._peel()
        if decoded is None:
            return None
        removed, added = (
            [f"{digest:016x}" for digest in sorted(decoded[sign])] for sign in (1, -1)
        )
        num_paragraphs = sum(self.counts) // SKETCH_ROWS
        union_size = num_paragraphs + len(added)
        similarity = (num_paragraphs - len(removed)) / union_size if union_size else 1.0
        return removed, added, similarity, len(self.counts)

    def _peel(self) -> dict[int, list[int]] | None:
        """Decode in place by peeling pure cells. Return digests by sign, or None on failure."""
        decoded = {1: [], -1: []}
        pending = list(range(len(self.counts)))
        while pending:
            cell = pending.pop()
            sign = self.counts[cell]
            digest = self.digests[cell]
            if sign in decoded and _hash_digest(digest)[0] == self.checksums[cell]:
                decoded[sign].append(digest)
                pending += self._add(digest, -sign)
                # Decoding more digests than there are cells implies a checksum collision.
                if len(decoded[sign]) > len(self.counts):
                    return None
        return None if any(self.counts) or any(self.digests) else decoded

    def _add(self, digest: int, count_delta: int) -> list[int]:
        (checksum, *row_hashes), width = _hash_digest(digest), self.width
        cells = [
            row * width + row_hash % width for row, row_hash in enumerate(row_hashes)
        ]
        for cell in cells:
            self.counts[cell] += count_delta
            self.digests[cell] ^= digest
            self.checksums[cell] ^= checksum
        return cells


def _hash_digest(digest: int) -> tuple[int, ...]:
    """Return the digest's checksum followed by one hash per sketch row."""
    return _HASHES_STRUCT.unpack(xxh3_128_digest(digest.to_bytes(8, "little")))


def _get_struct_format(num_cells: int) -> str:
    return f"<{num_cells}i{num_cells}Q{num_cells}I"
