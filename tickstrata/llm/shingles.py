"""Word n-gram shingling, MinHash sketches and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstrata.llm.batches import (
    sizes_to_bounds,
    hash_words,
    splitmix64,
    split_words,
    expand_runs,
)

SKETCH_SIZE = 128
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Shingling:
    """Links texts whose ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``n_words`` words
    yields a single shingle of all its words. Shingles are stored as 64-bit hashes.
    """

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in text order, including duplicates, and per-text offsets."""
        words, offsets = split_words(pc.utf8_lower(texts))
        word_hashes = np.concatenate(
            [hash_words(words), np.zeros(self.n_words, np.uint64)]
        )
        shingle_counts = np.maximum(np.diff(offsets) - self.n_words + 1, 1)
        text_ids, positions = expand_runs(shingle_counts)
        starts = offsets[text_ids] + positions
        ends = offsets[text_ids + 1]
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.n_words):
            word_hash = np.where(starts + step < ends, word_hashes[starts + step], 0)
            shingles = shingles * 0x9E3779B97F4A7C15 + word_hash
        return splitmix64(shingles), sizes_to_bounds(shingle_counts)

    def sketches(self, texts: pa.Array, seed: int) -> np.ndarray:
        """Return a MinHash sketch of ``SKETCH_SIZE`` 16-bit values for each text.

        Two sketches match at a position with probability equal to the texts' Jaccard similarity.
        """
        shingles, offsets = self.shingles(texts)
        hashes = splitmix64(shingles + seed).astype(np.uint32)
        multipliers = (
            splitmix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = [
            np.minimum.reduceat(hashes * mult, offsets[:-1]) for mult in multipliers
        ]
        return splitmix64(np.stack(min_hashes, axis=1).astype(np.uint64)).astype(
            np.uint16
        )

    def linked_pairs(
        self, texts: pa.Array, left_end: int, right_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of texts whose exact Jaccard similarity meets the threshold.

        Compares ``texts[:left_end]`` with ``texts[right_start:]``.
        """
        _, text_ids, shingle_ids = self._incidence(texts)
        set_sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        mask = is_shared[shingle_ids]
        text_ids = text_ids[mask]
        shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
        n_shared = int(is_shared.sum())
        block_size = max(MATRIX_CELLS // len(texts), 1)
        intersection = np.zeros((left_end, len(texts) - right_start))
        for start in range(0, n_shared, block_size):
            block = slice(*np.searchsorted(shingle_ids, [start, start + block_size]))
            incidence = np.zeros(
                (len(texts), min(block_size, n_shared - start)), np.float32
            )
            incidence[text_ids[block], shingle_ids[block] - start] = 1
            intersection += incidence[:left_end] @ incidence[right_start:].T
        union = set_sizes[:left_end, None] + set_sizes[right_start:] - intersection
        left, right = np.nonzero(
            np.triu(intersection / union >= self.threshold, 1 - right_start)
        )
        return left, right + right_start

    def consensus(self, texts: pa.Array) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts, in ascending order."""
        unique_shingles, _, shingle_ids = self._incidence(texts)
        return unique_shingles[2 * np.bincount(shingle_ids) > len(texts)]

    def near_consensus(
        self, texts: pa.Array, consensuses: list[np.ndarray]
    ) -> list[bool]:
        """Flag texts close enough to their consensus that any two sharing it must be linked.

        If two sets lack a and a' shingles of a set P and add b and b', their similarity is at
        least (|P| - a - a') / (|P| + b + b'). Each text must therefore deviate by less than half
        of the margin that the threshold allows.
        """
        shingles, offsets = self.shingles(texts)
        is_near = []
        for (start, end), consensus in zip(pairwise(offsets), consensuses, strict=True):
            text_shingles = np.unique(shingles[start:end])
            n_common = len(np.intersect1d(text_shingles, consensus, assume_unique=True))
            deviation = (
                len(consensus)
                - n_common
                + self.threshold * (len(text_shingles) - n_common)
            )
            is_near.append(2 * deviation + 1e-6 < (1 - self.threshold) * len(consensus))
        return is_near

    def _incidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique shingles and unique (text, shingle) index pairs, sorted by shingle."""
        shingles, offsets = self.shingles(texts)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        pair_keys = np.sort(shingle_ids * len(texts) + expand_runs(np.diff(offsets))[0])
        shingle_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
        )
        return unique_shingles, text_ids, shingle_ids
