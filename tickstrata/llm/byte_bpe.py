"""Byte-level BPE: encode text to token ids using a merge ranks file, and decode ids to bytes."""

import base64
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickstrata.llm.batches import (
    binary_array,
    sizes_to_bounds,
    apply_in_slices,
    raw_bytes,
)
from tickstrata.llm.columns import sanitise_text, with_struct_fields
from tickstrata.llm.pretokenizer import Pretokenizer
from tickstrata.llm.token_cache import TokenCache


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with a base64 token and its rank (also its id) on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte.")
    return ranks


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset at which each token starts.

    Any slice of ids decodes to the bytes between its offsets. Null or empty text produces no
    tokens, and there are no special tokens. Rank ties are broken by merging the leftmost pair.
    Runtime is near linear in text length, even for a single very long word.
    """
    pretokenizer = Pretokenizer()
    token_lengths = np.diff(raw_bytes(_tokens_by_id(ranks))[1])
    cache = TokenCache(
        lambda pieces: (merge_pairs(piece, ranks).tobytes() for piece in pieces)
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = cache.encode(*pretokenizer.split(texts))
        byte_bounds = sizes_to_bounds(token_lengths.take(ids))
        offsets = byte_bounds[:-1] - np.repeat(
            byte_bounds[bounds[:-1]], np.diff(bounds)
        )
        list_arrays = [
            pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.int32))
            for values in (ids, offsets)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["token_ids", "token_offsets"])

    return_type = "token_ids ARRAY<INT>, token_offsets ARRAY<INT>"
    return with_struct_fields(
        docs, apply_in_slices(encode, return_type, sanitise_text(text_column))
    )


def decode_ids(
    df: DataFrame, ranks: dict[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens.

    The column is binary because a token sequence may end in the middle of a character. The result
    is null if the list is null or contains a null or out-of-vocabulary id.
    """
    vocabulary = pa.concat_arrays(
        [_tokens_by_id(ranks), pa.nulls(1, pa.large_binary())]
    )
    unknown_id = len(vocabulary) - 1

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocabulary.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_invalid[np.searchsorted(bounds, unknown_positions, "right") - 1] = True
        data, byte_bounds = raw_bytes(tokens)
        return binary_array(data, byte_bounds[bounds]).take(
            pa.array(np.arange(len(id_lists)), mask=is_invalid)
        )

    return df.withColumn("decoded", apply_in_slices(decode, "BINARY", col(ids_column)))


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> array:
    """Encode a piece to token ids by repeatedly merging the lowest-ranked adjacent pair.

    Parts start as single bytes and form a linked list indexed by byte position. Candidate merges
    are kept in a heap; an entry is stale once either of its parts has been merged with another.
    """
    get_rank, size = ranks.get, len(piece)
    if (rank := get_rank(piece)) is not None:
        return array("I", [rank])
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, end, ends[end]))
    return array(
        "I", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
