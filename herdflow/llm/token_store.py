"""Compressed binary storage for token ids, with random access by document.

Each document is one zstandard frame. Short frames compress poorly, so all frames share a dictionary
trained on the serialized ids of a sample. A store is a folder containing these files:

``dictionary``
    The zstandard dictionary.
``NNNNNN.frames``
    A shard's frames, concatenated in ascending ``doc_id`` order.
``NNNNNN.index``
    The SHA-256 of the dictionary, followed by one ``INDEX_ENTRY_DTYPE`` record per frame.
``manifest.json``
    The dictionary hash, the token id dtype and the ordered list of shards. It is written last as
    a commit marker, so a folder without it is not a valid store.
"""

import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.llm.sampling import compute_range_boundaries, hash_sample
from herdflow.llm.tasks import Batches, map_batches, rebatch_by_size, select_texts
from herdflow.llm.tokenizing import ENCODED_BATCH_BYTES, BroadcastEncoder
from herdflow.llm.words import lengths_to_offsets, unflatten_bytes, flatten_bytes

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("tokens", "<u4"),
    ]
)
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 112 << 10
# The dictionary is trained on documents up to this size; longer ones barely benefit from it.
SHORT_DOCUMENT_BYTES = 8 << 10
_TOKENS_PER_READ = 1 << 20
_MIN_DOC_ID = np.iinfo(np.int64).min


class TokenStore:
    """A token store persisted in ``folder``."""

    def __init__(self, folder: Folder):
        manifest = json.loads(folder.read_file("manifest.json"))
        self._spark = folder.spark
        self._shards = manifest["shards"]
        self._files = _ShardFiles(
            folder.uri, folder.read_file("dictionary"), manifest["id_type"]
        )
        if self._files.dictionary_hash.hex() != manifest["dictionary_sha256"]:
            raise ValueError(f"{folder.path} was written with another dictionary")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Folder,
        tokenizer: str | Path,
        end_id: int,
        shard_bytes: int = 32 << 20,
        dictionary_sample_size: int = 2000,
    ) -> "TokenStore":
        """Encode ``docs`` with the ``tokenizer`` file and write them to an empty or new ``folder``.

        ``end_id`` is appended to every document, so a null or empty text has one token. Rows with
        a null ``doc_id`` sort first, and rows with the same ``doc_id`` are ordered by frame bytes.
        Each shard covers about ``shard_bytes`` of text. The dictionary is trained on at most
        ``dictionary_sample_size`` documents. Only compressed frames are shuffled.
        """
        if folder.names():
            raise FileExistsError(f"{folder.path} is not empty")
        texts = select_texts(docs)
        encoder = BroadcastEncoder(folder.spark, tokenizer, end_id)
        dictionary = _train_dictionary(texts, encoder, dictionary_sample_size)
        files = _ShardFiles(folder.create().uri, dictionary, encoder.get().id_type.str)
        shard_boundaries = compute_range_boundaries(texts, shard_bytes)

        def compress(batches: Batches) -> Batches:
            compressor = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, files.zstd_dictionary, write_checksum=True
            )
            for batch in rebatch_by_size(batches, "text", ENCODED_BATCH_BYTES):
                ids, offsets = encoder.get().encode(batch["text"])
                doc_ids = batch["doc_id"].fill_null(_MIN_DOC_ID).to_numpy()
                columns = {
                    "shard": np.searchsorted(shard_boundaries, doc_ids, "right").astype(
                        np.int32
                    ),
                    "doc_id": batch["doc_id"],
                    "tokens": np.diff(offsets),
                    "frame": [
                        compressor.compress(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
                yield pa.record_batch(columns)

        frames = map_batches(
            texts, compress, "shard int, doc_id long, tokens long, frame binary"
        )
        partitioned_frames = frames.repartitionById(
            len(shard_boundaries) + 1, F.col("shard")
        )
        sorted_frames = partitioned_frames.sortWithinPartitions("doc_id", "frame")
        shards = map_batches(
            sorted_frames, files.write_shard, "shard long, first_id long, tokens long"
        )
        manifest = {
            "dictionary_sha256": files.dictionary_hash.hex(),
            "id_type": files.id_type,
            "shards": [shard.asDict() for shard in sorted(shards.collect())],
        }
        folder.write_file("dictionary", dictionary)
        folder.write_file("manifest.json", json.dumps(manifest).encode())
        return cls(folder)

    def read(self) -> DataFrame:
        """Read all documents, using one task per shard.

        Each row has ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and
        ``ids`` packed as little-endian unsigned 32-bit integers.
        """
        starts = accumulate((shard["tokens"] for shard in self._shards), initial=0)
        shard_offsets = [
            (shard["shard"], start) for shard, start in zip(self._shards, starts)
        ]
        table = pa.table(
            list(np.array(shard_offsets, np.int64).reshape(-1, 2).T), ["shard", "start"]
        )
        shards = self._spark.createDataFrame(table)
        partitioned_shards = shards.repartitionById(
            max(len(shard_offsets), 1), F.col("shard").cast("int")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(partitioned_shards, self._files.read_shards, schema)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the first matching document's token ids, reading only one index and one frame."""
        if insertion_point := bisect_right(
            self._shards, doc_id, key=lambda shard: shard["first_id"]
        ):
            shard = self._shards[insertion_point - 1]["shard"]
            index = self._files.read_index(shard)
            if len(entries := index[index["has_id"] & (index["doc_id"] == doc_id)]):
                return self._files.read_ids(shard, entries[:1])
        raise KeyError(doc_id)


def _train_dictionary(
    texts: DataFrame, encoder: BroadcastEncoder, sample_size: int
) -> bytes:
    def serialize(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            ids, offsets = encoder.get().encode(batch["text"])
            yield pa.record_batch({"ids": unflatten_bytes(ids, offsets * ids.itemsize)})

    short_texts = texts.where(F.octet_length("text") <= SHORT_DOCUMENT_BYTES)
    sample = hash_sample(
        short_texts, sample_size, F.struct("doc_id", "text"), texts.count()
    )
    examples = map_batches(sample, serialize, "ids binary").toArrow()["ids"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, examples, k=64, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw examples as the dictionary.
        return b"".join(examples)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class _ShardFiles:
    """Reader and writer for a store's shard files, usable inside Spark tasks."""

    uri: str
    dictionary: bytes
    id_type: str

    @cached_property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @property
    def zstd_dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.dictionary)

    def write_shard(self, batches: Batches) -> Batches:
        """Write one shard's sorted frames. Idempotent: a retried task writes the same bytes."""
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        num_tokens = 0
        with self._create(shard, "frames") as frames_file, self._create(
            shard, "index"
        ) as index_file:
            index_file.write(self.dictionary_hash)
            for batch in chain([first_batch], batches):
                data, offsets = flatten_bytes(batch["frame"])
                entries = np.empty(len(batch), INDEX_ENTRY_DTYPE)
                entries["has_id"] = batch["doc_id"].is_valid()
                entries["doc_id"] = batch["doc_id"].fill_null(_MIN_DOC_ID)
                entries["offset"], entries["size"] = frames_file.tell() + offsets[
                    :-1
                ], np.diff(offsets)
                entries["tokens"] = batch["tokens"]
                frames_file.write(data)
                index_file.write(entries.tobytes())
                num_tokens += pc.sum(batch["tokens"]).as_py()
        first_id = first_batch["doc_id"][:1].fill_null(_MIN_DOC_ID)
        yield pa.record_batch(
            {"shard": [shard], "first_id": first_id, "tokens": [num_tokens]}
        )

    def read_shards(self, batches: Batches) -> Batches:
        for shard, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            index = self.read_index(shard)
            read_groups = lengths_to_offsets(index["tokens"])[:-1] // _TOKENS_PER_READ
            for entries in np.split(index, np.flatnonzero(np.diff(read_groups)) + 1):
                ids = self.read_ids(shard, entries)
                offsets = lengths_to_offsets(entries["tokens"])
                columns = {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(ids, offsets * ids.itemsize),
                }
                yield pa.record_batch(columns)
                start += len(ids)

    def read_index(self, shard: int) -> np.ndarray:
        with self._open(shard, "index") as file:
            if file.read(len(self.dictionary_hash)) != self.dictionary_hash:
                raise ValueError(
                    f"shard {shard} of {self.uri} was written with another dictionary"
                )
            return np.frombuffer(file.read(), INDEX_ENTRY_DTYPE)

    def read_ids(self, shard: int, entries: np.ndarray) -> np.ndarray:
        """Read the concatenated token ids of consecutive documents."""
        offsets = lengths_to_offsets(entries["size"]).tolist()
        with self._open(shard, "frames") as file:
            data = file.read_at(offsets[-1], int(entries["offset"][0]))
        decompress = zstandard.ZstdDecompressor(self.zstd_dictionary).decompress
        packed_ids = b"".join(
            decompress(data[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        return np.frombuffer(packed_ids, self.id_type).astype("<u4")

    def _open(self, shard: int, extension: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{shard:06}.{extension}")

    @contextmanager
    def _create(self, shard: int, extension: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and move it to its final path on success."""
        fs, root = FileSystem.from_uri(self.uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            yield file
        fs.move(temp_path, f"{root}/{shard:06}.{extension}")
