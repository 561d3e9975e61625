"""File operations that run inside Spark tasks. All are idempotent, so task retries are safe."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

from herdflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sidecar file that stores the original file name when it was too long and replaced by a digest.
NAME_FILE = ".name"
# Hadoop adds this suffix to a file while it is being copied.
_COPY_IN_PROGRESS_SUFFIX = "._COPYING_"
_CONTENT_BYTES_PER_BATCH = 16 << 20


def _join_path(root: str, relative_path: str) -> str:
    if any(part in ("", ".", "..") for part in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} does not lie inside {root}")
    return posixpath.join(root, relative_path)


@contextmanager
def created(fs: FileSystem, root: str, relative_path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to the target path on success."""
    path = _join_path(root, relative_path)
    parent = posixpath.dirname(path)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def write_files(root_uri: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Write one file per (relative path, bytes) row."""
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for relative_path, content in zip(*batch.columns):
            with created(fs, root, relative_path.as_py()) as file:
                file.write(content.as_buffer())


def remove_folders(root_uri: str, batches: Iterator[pa.RecordBatch]) -> None:
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for relative_path in batch.column(0).to_pylist():
            with suppress(FileNotFoundError):
                fs.delete_dir(_join_path(root, relative_path))


def move_files(
    root_uri: str, target_uri: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Move files, preserving relative paths. A single-file subfolder is moved as a whole."""
    (fs, root), (_, target) = FileSystem.from_uri(root_uri), FileSystem.from_uri(
        target_uri
    )
    for batch in batches:
        for path in batch.column(0).to_pylist():
            folder = posixpath.dirname(path)
            is_new_folder = folder and not _exists(fs, _join_path(target, folder))
            if is_new_folder and _list_visible_entries(fs, root, folder).keys() == {
                path
            }:
                path = folder
            if _exists(fs, _join_path(root, path)):
                fs.create_dir(posixpath.dirname(_join_path(target, path)))
                fs.move(_join_path(root, path), _join_path(target, path))


def list_entries(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the relative paths of the direct children of the given subfolders."""
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            yield _paths_to_batch(list(_list_visible_entries(fs, root, folder)))


def find_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the relative path and size of every file at or below the given paths."""
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        paths, sizes = batch.column(0).to_pylist(), {}
        pending = dict(
            zip(paths, fs.get_file_info([_join_path(root, path) for path in paths]))
        )
        while pending:
            path, entry = pending.popitem()
            if entry.type == FileType.Directory:
                pending |= _list_visible_entries(fs, root, path)
            elif entry.is_file and not path.endswith(_COPY_IN_PROGRESS_SUFFIX):
                sizes[path] = entry.size
        yield _paths_to_batch(list(sizes)).append_column(
            "length", pa.array(sizes.values(), pa.int64())
        )


def read_short_files(
    root_uri: str, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``content`` to (``staged_path``, ``file_size``) rows; null for files over ``max_bytes``.

    Files removed since they were listed are skipped.
    """
    fs, root = FileSystem.from_uri(root_uri)

    def read_content(path: str, size: int) -> bytes | None:
        with fs.open_input_file(_join_path(root, path)) as file:
            return file.read() if size <= max_bytes else None

    for batch in batches:
        contents, batch_bytes = {}, 0
        files = zip(batch["staged_path"].to_pylist(), batch["file_size"].to_pylist())
        for row_index, (path, size) in enumerate(files):
            with suppress(FileNotFoundError):
                contents[row_index] = read_content(path, size)
            batch_bytes += size
            if batch_bytes >= _CONTENT_BYTES_PER_BATCH or row_index == len(batch) - 1:
                rows = batch.take(pa.array(list(contents), pa.int64()))
                yield rows.append_column(
                    "content", pa.array(contents.values(), pa.binary())
                )
                contents, batch_bytes = {}, 0


def read_long_names(root_uris: pa.Array, paths: pa.Array) -> pa.Array:
    """Read the ``NAME_FILE`` sidecar of each relative path, or return null if either is missing."""

    def read_name(root_uri: str, path: str) -> str | None:
        fs, root = FileSystem.from_uri(root_uri)
        name_file = posixpath.join(posixpath.dirname(_join_path(root, path)), NAME_FILE)
        with suppress(FileNotFoundError), fs.open_input_file(name_file) as file:
            return file.read().decode()

    rows = zip(root_uris.to_pylist(), paths.to_pylist())
    return pa.array(
        [path and read_name(root_uri, path) for root_uri, path in rows], pa.string()
    )


def read_parts(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the file's header line and the split's content to (``path``, ``start``) rows.

    A split contains the complete lines, including terminators, that begin within ``split_bytes``
    bytes from offset ``start``.
    """
    for batch in batches:
        for row_index in range(len(batch)):
            start = batch["start"][row_index].as_py()
            with _open(batch["path"][row_index].as_py()) as file:
                header = file.readline()
                file.seek(max(start - 1, 0))
                skipped_bytes = len(file.readline()) - 1 if start else 0
                content = file.read(max(split_bytes - skipped_bytes, 0))
                if content and not content.endswith(b"\n"):
                    content += file.readline()
            row = batch.slice(row_index, 1).append_column("header", [header])
            yield row.append_column("content", [content])


def _open(path: str) -> io.BufferedReader:
    """Open a file from a Spark-style path, which is a URI without percent-encoding."""
    uri_prefix, file_path = re.fullmatch(
        r"(?s)([\w+.-]+:(?://[^/]*)?)(/.*)", path
    ).groups()
    fs, root = FileSystem.from_uri(f"{uri_prefix}/")
    return io.BufferedReader(fs.open_input_file(root.rstrip("/") + file_path))


def _exists(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != FileType.NotFound


def _list_visible_entries(
    fs: FileSystem, root: str, folder: str
) -> dict[str, FileInfo]:
    entries = fs.get_file_info(
        FileSelector(posixpath.join(root, folder), allow_not_found=True)
    )
    visible_entries = (
        entry for entry in entries if not entry.base_name.startswith((".", "_"))
    )
    return {posixpath.join(folder, entry.base_name): entry for entry in visible_entries}


def _paths_to_batch(paths: list[str]) -> pa.RecordBatch:
    return pa.record_batch({"path": pa.array(paths, pa.string())})
