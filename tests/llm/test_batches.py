"""Test that the helpers that limit task memory preserve data across batch boundaries."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickstrata.llm.batches import iter_slices, split_words, rebatch_by_group
from tickstrata.llm.token_cache import TokenCache

TEXTS = st.lists(st.text("ab \n", max_size=9), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_slices_contain_each_text_and_word_exactly_once(texts, slice_size):
    actual = []
    for text_slice in iter_slices(pa.array(texts, pa.string()), slice_size):
        words, offsets = split_words(text_slice)
        actual += [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [text.split() for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
def test_groups_are_not_split_across_batches(keys, rows_per_batch):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(rows_per_batch)
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in pairwise(offsets)
    ]
    assert actual == [list(group) for _, group in groupby(keys)]


@settings(deadline=None)
@given(st.lists(TEXTS), st.integers(1, 20))
def test_token_ids_are_independent_of_cache_size(text_batches, max_entries):
    cache = TokenCache(
        lambda misses: (text.encode("utf-32-le") for text in misses), max_entries
    )
    for texts in text_batches:
        ids, offsets = cache.encode(
            pa.array(texts, pa.string()), np.arange(len(texts) + 1)
        )
        assert [
            "".join(map(chr, ids[start:end])) for start, end in pairwise(offsets)
        ] == texts
