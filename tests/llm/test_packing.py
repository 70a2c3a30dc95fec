"""Test sequence packing against a linear best-fit search, and token chunks against the tokenizer."""

import math
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, prose, records, write_tables
from tests.support import assert_rows, executed_plan, to_tuples
from tickstrata.llm.packing import OpenSequences, pack_documents
from tickstrata.llm.queries import PACKING_VOCABULARY, packed_sequences
from tickstrata.llm.tables import resolve_vocabulary_path

VOCABULARY = resolve_vocabulary_path(PACKING_VOCABULARY)


def get_validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that its chunks are contiguous and within capacity."""
    chunks_by_sequence = defaultdict(list)
    for row in records(packed_df, "offset"):
        chunks_by_sequence[row["sequence_id"]].append(row)
    lengths = []
    for rows in chunks_by_sequence.values():
        *offsets, total_length = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and total_length <= capacity
        lengths.append(total_length)
    return lengths


@given(st.integers(1, 40), st.lists(st.integers(0, 1000)))
def test_placement_matches_linear_best_fit_search(capacity, samples):
    sequences = OpenSequences(capacity)
    free_space = {}
    for length in (sample % capacity + 1 for sample in samples):
        best_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence_id, offset = sequences.place(length)
        assert free_space.get(sequence_id, capacity) == best_fit == capacity - offset
        free_space[sequence_id] = best_fit - length


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        prose(1, 40_000),
        "x" * 5000,
        prose(2),
        prose(2),
    ]
    texts += [
        "It's ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}a\xa0b\x1cc 12 <|endoftext|> 😀"
    ]
    texts += ["a~ ~ b~c \xa0 ~~ End. end, end it's! e.g., no?! 1a: a.. café. ."]
    ids = [0, 1, 2, 3, 4, 5, None, 7, 7, 9, 10]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in zip(ids, texts, strict=True):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(tokens), 64):
            chunk = tokens[start : start + 64].tobytes()
            expected.append(
                (doc_id, start // 64, start, len(chunk) // 4, zlib.crc32(chunk), chunk)
            )
    packed_df = pack_documents(
        documents(spark, texts, ids), resolve_vocabulary_path(name), 64
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    get_validated_sequence_lengths(packed_df, 64)


def test_report_packs_token_ids_but_omits_them_from_output(spark, tmp_path):
    docs = documents(spark, [prose(n, 10 * n) for n in range(8)])
    report_df = packed_sequences(spark, write_tables(tmp_path, documents=docs), 64)
    assert_rows(
        report_df, to_tuples(pack_documents(docs, VOCABULARY, 64, with_ids=False))
    )
    assert re.search(r"MapInArrow place\([^)]*\bids#", executed_plan(report_df))


def test_grouped_packing_is_space_efficient_and_independent_of_partitioning(spark):
    docs = documents(spark, [prose(n, n % 70) for n in range(1500)])
    baseline_df, repartitioned_df = (
        pack_documents(df, VOCABULARY, 256, with_ids=False, group_documents=500)
        for df in (docs, docs.repartition(3))
    )
    assert_rows(baseline_df, to_tuples(repartitioned_df))
    lengths = get_validated_sequence_lengths(baseline_df, 256)
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / 256)
