"""Split texts into passages and extract vocabulary-free numeric features from each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstrata.llm.batches import (
    sizes_to_bounds,
    hash_words,
    splitmix64,
    raw_bytes,
    split_words,
    expand_runs,
)

PASSAGE_WORDS = 64
WORD_BUCKETS = 64
WORD_LENGTHS = 16
# Whitespace classes come first. Control bytes and non-ASCII bytes form two additional classes.
BYTE_CLASSES = (
    " \t\x0b\x0c\r",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".:;?",
    ",",
    "!",
    "\"'()-[]",
    "#$%&*+/<=>@\\^_`{|}~",
)
N_BLANK_CLASSES = 2
N_CLASSES = len(BYTE_CLASSES) + 2
N_FEATURES = N_CLASSES**2 + WORD_BUCKETS + WORD_LENGTHS + 4


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and the row bounds of each document."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at the given indices."""
        sizes = np.diff(self.bounds)[doc_indices]
        bag_indices, offsets = expand_runs(sizes)
        return Bags(
            self.features[self.bounds[doc_indices][bag_indices] + offsets],
            sizes_to_bounds(sizes),
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each full text into evenly sized passages and compute their features.

    Every text yields at least one passage, each of at most ``PASSAGE_WORDS`` words. The features
    are the relative frequencies of byte-class bigrams, hashed words and word lengths, repetition
    rates within the passage and against the preceding text, and the passage length.
    """
    words, word_bounds = split_words(texts)
    n_words = np.diff(word_bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bounds = sizes_to_bounds(n_passages)
    doc_indices, positions = expand_runs(n_words)
    passage_ids = (
        bounds[doc_indices]
        + positions * n_passages[doc_indices] // n_words[doc_indices]
    )
    sizes = np.bincount(passage_ids, minlength=bounds[-1])

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(passage_ids[mask], minlength=len(sizes)) / np.maximum(sizes, 1)
        )[:, None]

    hashes = hash_words(words)
    prev_hashes = np.where(positions > 0, np.roll(hashes, 1), 0)
    length_buckets = np.minimum(pc.utf8_length(words).to_numpy(), WORD_LENGTHS) - 1
    features = [
        _compute_byte_pair_frequencies(texts, bounds, sizes),
        _compute_relative_frequencies(
            passage_ids,
            (hashes % WORD_BUCKETS).astype(np.int64),
            len(sizes),
            WORD_BUCKETS,
        ),
        _compute_relative_frequencies(
            passage_ids, length_buckets, len(sizes), WORD_LENGTHS
        ),
        compute_word_fraction(hashes == prev_hashes),
        compute_word_fraction(_flag_duplicates(hashes, passage_ids)),
        compute_word_fraction(
            _flag_duplicates(splitmix64(prev_hashes) + hashes, doc_indices)
        ),
        sizes[:, None] / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(features, dtype=np.float32)), bounds)


def _compute_byte_pair_frequencies(
    texts: pa.Array, bounds: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    class_lookup = np.repeat(np.array([N_CLASSES - 2, N_CLASSES - 1], np.uint8), 128)
    for class_id, chars in enumerate(BYTE_CLASSES):
        class_lookup[list(chars.encode())] = class_id
    data, text_bounds = raw_bytes(texts)
    classes = class_lookup.take(data)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[text_bounds] = 0
    prev_classes = prev_classes[:-1]
    word_starts = np.flatnonzero(
        (prev_classes < N_BLANK_CLASSES) & (classes >= N_BLANK_CLASSES)
    )
    passage_starts = np.append(word_starts, len(data))[sizes_to_bounds(n_words)]
    passage_starts[bounds] = text_bounds
    passage_ids = np.repeat(np.arange(len(n_words)), np.diff(passage_starts))
    return _compute_relative_frequencies(
        passage_ids, prev_classes * N_CLASSES + classes, len(n_words), N_CLASSES**2
    )


def _compute_relative_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, n_passages: int, n_values: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_values + values, minlength=n_passages * n_values
    )
    counts = counts.reshape(n_passages, n_values)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same group.

    Dictionary codes count up from zero, so only a first occurrence raises the running maximum.
    """
    codes = (
        pa.array(hashes + splitmix64(group_ids.astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
