"""Vectorized word splitting and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Hashing is vectorized in 8-byte blocks for words up to this size; longer ones are hashed singly.
SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
_TERM_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
# Match non-alphanumeric Latin-1 and 3- or 4-byte characters, and scripts written without spaces.
_WIDE_PUNCTUATION = r"[^\x00-\x7f\x{c0}-\x{7ff}\pL\pN\pM]"
_IDEOGRAPH = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first + 1) ^ second


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def unflatten_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte offsets into ``data``.

    ``data`` holds all texts, each followed by a newline, and text ``i`` starts at
    ``text_bounds[i]``. Its word indices run from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split into maximal runs of ``word_bytes``, a ``byte_class`` that must exclude newline."""
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast("string"), "", "\n")
        )
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Split into lowercased alphanumeric words, treating each ideograph as a separate word."""
        texts = pc.utf8_lower(texts)
        byte_values = np.frombuffer(flatten_bytes(texts)[0], np.uint8)
        if ((byte_values == 0xC2) | (byte_values >= 0xE0)).any():
            texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
            texts = pc.replace_substring_regex(texts, _IDEOGRAPH, r" \1 ")
        return cls.split(texts, _TERM_BYTES)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def owners_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word indices."""
        return np.searchsorted(self.bounds[:-1], word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = lengths[long_indices] - offset
            block = uint64_view[
                self.starts[long_indices] + offset
            ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[long_indices] = mix64(hashes[long_indices] ^ block)
            long_indices = long_indices[remaining > 8]
        for i in long_indices:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes
