"""Helpers for processing Arrow batches and NumPy arrays on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by ``data``, without copying it."""
    offsets = pa.array(offsets).cast(pa.int32())
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_size(
    batches: Batches, max_text_bytes: int, min_row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches to cap their ``text`` bytes, so that peak memory depends only on the longest text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for span in split_by_size(np.maximum(sizes, min_row_bytes), max_text_bytes):
            yield batch[span]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.flatnonzero(mark_run_starts(*(batch[key].to_numpy() for key in keys)))[
                -1
            ]
        )
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
