"""Text encoding from a tokenizer file, with a cache to avoid retokenizing repeated words.

Texts are split into chunks before whitespace and before a comma or period that ends a word. Most
tokenizers never merge across these boundaries, so a text's ids are the concatenated ids of its
chunks. Chunks repeat far more than the tokenizer's small built-in cache can exploit. If chunking
changes the ids of a probe text, the encoder falls back to tokenizing whole texts.
"""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from herdflow.llm.words import lengths_to_offsets, unflatten_bytes, flatten_bytes

ENCODED_BATCH_BYTES = 8 << 20
CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 512
_PROBE_TEXT = "It's a test,  of 12.5 cuts.\n\nNaïve words\tend... here, 你好 (x.y,z) a.\nEnd.\r\n  Yes "


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return a tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastEncoder:
    """Provides an ``Encoder`` to tasks. The tokenizer file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, tokenizer: str | Path, end_id: int):
        tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
        self._arguments = spark.sparkContext.broadcast((tokenizer_json, end_id))

    def get(self) -> "Encoder":
        """Return the process-local encoder, whose cache is reused across tasks."""
        return _get_cached_encoder(*self._arguments.value)


class Encoder:
    """Encodes texts like ``Tokenizer.encode`` without special tokens, then appends ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)
        probe = pa.array([_PROBE_TEXT])
        chunked_ids = self._tokenize(_chunks(probe)[0])
        self._may_cut = (
            flatten_bytes(chunked_ids)[0] == flatten_bytes(self._tokenize(probe))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        unsplit = texts.cast(pa.binary()), np.arange(len(texts) + 1)
        chunks, text_offsets = _chunks(texts) if self._may_cut else unsplit
        dict_encoded = chunks.dictionary_encode()
        data, offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = offsets[text_offsets] // self.id_type.itemsize
        ids = np.insert(np.frombuffer(data, self.id_type), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, tokenizing and caching any misses."""
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        self._chunks, self._ids, self._uses = (
            pa.concat_arrays([self._chunks, new_chunks]),
            pa.concat_arrays([self._ids, self._tokenize(new_chunks)]),
            np.pad(self._uses, (0, len(new_chunks))),
        )
        self._uses[cache_indices] += 1
        packed_ids = self._ids.take(cache_indices)
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._chunks, self._ids = self._chunks.take(
                retained_indices
            ), self._ids.take(retained_indices)
            self._uses = self._uses[retained_indices] // 2
        return packed_ids

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        lengths, ids = [], [np.empty(0, self.id_type)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = chunks[start : start + _CHUNKS_PER_CALL].cast(pa.string())
            texts = texts.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids_per_chunk = [encoding.ids for encoding in encodings]
            lengths += map(len, ids_per_chunk)
            ids.append(np.fromiter(chain.from_iterable(ids_per_chunk), self.id_type))
        return unflatten_bytes(
            np.concatenate(ids), lengths_to_offsets(lengths) * self.id_type.itemsize
        )


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and the per-text offsets into them."""
    data, text_byte_offsets = flatten_bytes(texts)
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    byte = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
    after_word = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 & 0xFC != 0xE0)
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary = after_word & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary |= after_letter & ((byte == ord(",")) | (byte == ord(".")))
    is_boundary[text_byte_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, offsets), np.searchsorted(offsets, text_byte_offsets)
