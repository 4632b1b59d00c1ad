"""Listing and reading files inside tasks, on the file systems that PyArrow knows.

The module is sent to the executors by value, so they need PyArrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = (
    "file_path STRING, is_folder BOOLEAN, byte_count BIGINT, changed_ns BIGINT"
)

_BATCH_BYTES = 16 * 2**20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop location. Local reads are memory-mapped."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_folders(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """The entries of each folder ``file_path``. All paths are relative to ``root``."""
    system, base = resolve_file_system(root)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            selector = fs.FileSelector(
                f"{base}/{folder}".rstrip("/"), allow_not_found=bool(folder)
            )
            if entries := [
                _to_listing_entry(folder, info)
                for info in system.get_file_info(selector)
            ]:
                yield pa.RecordBatch.from_pylist(entries)


def read_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add the ``content`` of each ``file_path``; it is empty if the file has gone meanwhile."""
    system, base = resolve_file_system(root)
    for batch in batches:
        contents, size = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            try:
                with system.open_input_file(f"{base}/{path}") as file:
                    contents.append(file.read())
            except FileNotFoundError:
                contents.append(b"")
            size += len(contents[-1])
            if size >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents)
                )
                contents, size = [], 0


def _to_listing_entry(folder: str, info: fs.FileInfo) -> dict:
    try:
        name = info.base_name
    except UnicodeDecodeError as error:
        name = error.object.decode(errors="replace")
    return {
        "file_path": f"{folder}/{name}" if folder else name,
        "is_folder": info.type == fs.FileType.Directory,
        "byte_count": info.size or 0,
        "changed_ns": info.mtime_ns or 0,
    }
