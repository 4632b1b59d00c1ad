"""Compact integer array serialisation for shared memory-mapped files and inter-task messages."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from pricelake.llm.batches import slice_by_weight, lengths_to_offsets
from pricelake.sources.task_files import resolve_file_system

_ROWS_PER_CHUNK = 2**15
_END_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK
_ITEM_TYPES = [np.dtype(name) for name in ("<u1", "<i4", "<i8", "<u8", "<f8")]


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write a header with each array's dtype and length, then the arrays aligned to 8 bytes."""
    header = [
        len(arrays),
        *(x for a in arrays for x in (_ITEM_TYPES.index(a.dtype), len(a))),
    ]
    fs, path = resolve_file_system(uri)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, compression=None) as stream:
        for array in [np.array(header, "<i8"), *arrays]:
            stream.write(array.tobytes() + bytes(-array.nbytes % 8))


def map_arrays(uri: str) -> list[np.ndarray]:
    """Return read-only array views. Mounted files are memory-mapped; others are downloaded."""
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        buffer = file.read_buffer()
    count = int(np.frombuffer(buffer, "<i8", 1)[0])
    arrays, offset = [], 8 + 16 * count
    for dtype_index, length in (
        np.frombuffer(buffer, "<i8", 2 * count, 8).reshape(-1, 2).tolist()
    ):
        arrays.append(np.frombuffer(buffer, _ITEM_TYPES[dtype_index], length, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    return arrays


def pack_messages(columns: Sequence[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Encode each row range of non-negative integer columns as a message of compressed varints."""
    compressor = zstandard.ZstdCompressor(level=1)
    messages = []
    for chunk in slice_by_weight(np.diff(offsets), _ROWS_PER_CHUNK):
        bounds, encoded = offsets[chunk.start : chunk.stop + 1], []
        for column in columns:
            data, starts = _to_varints(column[bounds[0] : bounds[-1]])
            encoded.append(
                [data[a:b] for a, b in pairwise(starts[bounds - bounds[0]].tolist())]
            )
        for parts in zip(*encoded):
            frame = compressor.compressobj(sum(map(len, parts)))
            # Compress each column in a separate block so that it gets its own entropy coding.
            blocks = [frame.compress(part) + frame.flush(_END_BLOCK) for part in parts]
            messages.append(b"".join([*blocks, frame.flush()]))
    return messages


def unpack_messages(
    messages: Iterable[bytes], num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more non-empty messages into concatenated columns and per-message offsets."""
    payloads = list(map(zstandard.ZstdDecompressor().decompress, messages))
    sizes, tables = np.fromiter(map(len, payloads), np.int64), []
    for chunk in slice_by_weight(sizes, num_columns * _ROWS_PER_CHUNK):
        values, starts = _from_varints(
            np.frombuffer(b"".join(payloads[chunk]), np.uint8)
        )
        bounds = np.searchsorted(starts, lengths_to_offsets(sizes[chunk])).tolist()
        tables += [
            values[start:end].reshape(num_columns, -1)
            for start, end in pairwise(bounds)
        ]
    return np.hstack(tables), lengths_to_offsets([table.shape[1] for table in tables])


def _to_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode values as unsigned LEB128 varints and return the bytes and their offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 2**bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data.tobytes(), starts


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, data[:-1] < 128))
    first_bytes = data[starts]
    values = (first_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(first_bytes > 127)
    for byte_index in range(1, 9):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
    return values, starts
