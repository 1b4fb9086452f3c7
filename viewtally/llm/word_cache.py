"""A word-to-bytes cache with vectorised lookups and inserts over Arrow arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.arrays import to_byte_buffer

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A hash table whose lookup cost depends on the words requested, not on the cache size.

    Each word hashes to two slots that may hold its entry index. Keys are always compared byte for byte, so a hash
    collision can cause eviction and recomputation, but never a wrong value.
    """

    def __init__(self):
        self._slots = np.full(2**_SLOT_BITS, -1, np.int32)
        self._words = _GrowableBinaryArray()
        self._values = _GrowableBinaryArray()

    @property
    def nbytes(self) -> int:
        """Size in bytes of the cached words and values, excluding the fixed-size slot table."""
        return self._words.view().nbytes + self._values.view().nbytes

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for distinct ``words``, calling ``compute`` on cache misses and storing the results."""
        candidate_slots = _slots_of(words)
        entry_idx = np.full(len(words), -1, np.int32)
        binary_words = words.cast(pa.large_binary())
        for slots in candidate_slots:
            stored_idx = self._slots[slots]
            candidates = np.flatnonzero((entry_idx < 0) & (stored_idx >= 0))
            is_match = pc.equal(
                self._words.view().take(stored_idx[candidates]),
                binary_words.take(candidates),
            )
            hits = candidates[is_match.to_numpy(zero_copy_only=False)]
            entry_idx[hits] = stored_idx[hits]

        misses = np.flatnonzero(entry_idx < 0)
        if len(misses):
            entry_idx[misses] = len(self._words.view()) + np.arange(len(misses))
            self._values.extend(compute(words.take(misses)))
            self._words.extend(binary_words.take(misses))
            primary, secondary = candidate_slots[:, misses]
            self._slots[np.where(self._slots[primary] < 0, primary, secondary)] = (
                entry_idx[misses]
            )
        return self._values.view().take(entry_idx)


class _GrowableBinaryArray:
    """An append-only binary array that grows in place. All views must be released before calling ``extend``."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def extend(self, items: pa.Array) -> None:
        data, offsets = to_byte_buffer(items)
        self._offsets += (len(self._data) + offsets[1:]).data
        self._data += data.data

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) // 8 - 1, buffers
        )


def _slots_of(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first, middle and last eight bytes into a (2, n) array of candidate slots."""
    data, offsets = to_byte_buffer(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    lengths = np.diff(offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    excess_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
    for window_offset in (0, tail_offsets // 2, tail_offsets):
        hashes ^= uint64_windows[offsets[:-1] + window_offset] << excess_bits
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return (np.stack([hashes, hashes << _SLOT_BITS]) >> (64 - _SLOT_BITS)).view(
        np.int64
    )
