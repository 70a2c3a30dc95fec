"""A token id cache that reduces repeated tokenization of recurring text pieces."""

import gc
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstrata.llm.batches import hash_strings, raw_bytes

# Bytes reserved per entry in each of the two pools (text pieces and token ids).
ENTRY_BYTES = 20
SLOTS_PER_ENTRY = 4
EVICTION_RETAIN_FRACTION = 0.8


class TokenCache:
    """A hash table backed by fixed-size arrays that are allocated lazily on first use.

    Each slot points to the last entry that hashed to it. Hits are verified against the stored
    piece, so a collision or an overwritten entry only causes a miss. Frequent pieces tend to
    appear early, so a full cache evicts its newest entries.
    """

    def __init__(
        self, tokenize: Callable[[list], Iterable[bytes]], max_entries: int = 1_500_000
    ):
        """``tokenize`` must return each piece's token ids as packed unsigned 32-bit integers."""
        self._tokenize = tokenize
        self._max_entries = max_entries
        self._slots = self._pieces = self._ids = None
        # Entry 0 is the empty piece, which all slots initially point to.
        self._count = 1

    def encode(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and the piece ``offsets`` as token offsets."""
        if self._slots is None:
            # A reused worker may hold an earlier job's cache in a reference cycle. This code
            # allocates too few Python objects to trigger automatic garbage collection.
            gc.collect()
            self._slots = np.zeros(SLOTS_PER_ENTRY * self._max_entries, np.int32)
            self._pieces, self._ids = _ByteStringPool(
                self._max_entries
            ), _ByteStringPool(self._max_entries)
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.cast(pa.large_binary())
        slots = hash_strings(unique_pieces) % len(self._slots)
        entries = np.minimum(self._slots[slots], self._count - 1)
        hits = pc.equal(self._pieces.take(entries), unique_pieces).to_numpy(
            zero_copy_only=False
        )

        # Fetch the hits first, because ``tokenize`` may re-enter this cache.
        cached_ids = self._ids.take(entries[hits])
        misses = dict_encoded.dictionary.filter(~hits)
        tokenized = self._tokenize(misses.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(list(tokenized), pa.large_binary())
        ids = pa.concat_arrays([new_ids, cached_ids])
        positions = np.where(hits, len(misses) + np.cumsum(hits), np.cumsum(~hits)) - 1
        data, byte_offsets = raw_bytes(
            ids.take(positions[dict_encoded.indices.to_numpy()])
        )
        self._remember(slots[~hits], misses, new_ids)
        return data.view(np.uint32), byte_offsets[offsets] // 4

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        if self._pieces.put(self._count, pieces) and self._ids.put(self._count, ids):
            self._slots[slots] = self._count + np.arange(len(slots))
            self._count += len(slots)
        else:
            self._count = max(int(EVICTION_RETAIN_FRACTION * self._count), 1)


class _ByteStringPool:
    """Byte strings stored in a contiguous buffer and accessed by index."""

    def __init__(self, max_entries: int):
        self._data = np.empty(ENTRY_BYTES * max_entries, np.uint8)
        self._bounds = np.zeros(max_entries + 1, np.int64)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        stored = pa.Array.from_buffers(
            pa.large_binary(), indices.max(initial=0) + 1, buffers
        )
        return stored.take(indices)

    def put(self, first_index: int, strings: pa.Array) -> bool:
        """Store the strings starting at ``first_index``; return False if they do not fit."""
        data, offsets = raw_bytes(strings)
        start = self._bounds[first_index]
        if first_index + len(offsets) > len(self._bounds) or start + len(data) > len(
            self._data
        ):
            return False
        self._data[start : start + len(data)] = data
        self._bounds[first_index : first_index + len(offsets)] = start + offsets
        return True
