"""Test pretokenization against the regex, token ids against tiktoken, and round-trip decoding."""

import hashlib
from itertools import pairwise

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import column, documents, prose, records, write_tables
from tickstrata.literals import create_local_dataframe
from tickstrata.llm.byte_bpe import decode_ids, encode_texts, merge_pairs, read_ranks
from tickstrata.llm.pretokenizer import Pretokenizer
from tickstrata.llm.queries import BYTE_VOCABULARY, token_round_trip
from tickstrata.llm.tables import resolve_vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
PRETOKENIZER = Pretokenizer()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text("'''strevmldS  \n\t\xa0\x1c\x001²é!😀", max_size=14), max_size=5)
)
def test_pretokenizer_matches_reference_regex(texts):
    pieces, offsets = PRETOKENIZER.split(pa.array(["skipped", *texts])[1:])
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aeinrst .-=0"))
def test_token_ids_match_tiktoken(text):
    pieces, _ = PRETOKENIZER.split(pa.array([text]))
    ids = [rank for piece in pieces.to_pylist() for rank in merge_pairs(piece, RANKS)]
    assert ids == REFERENCE_ENCODING.encode_ordinary(text)


def test_ids_offsets_and_round_trip(spark):
    texts = [
        None,
        "",
        "  ",
        "I'll  say 日本語 <|endoftext|>\r\n",
        prose(1, 200_000),
        "ab" * 20_000,
    ]
    texts += [prose(2)] * 2
    encoded_df = encode_texts(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, None, None]), RANKS
    )
    for row, text in zip(records(decode_ids(encoded_df, RANKS)), texts, strict=True):
        text_bytes = (text or "").encode()
        assert row["token_ids"] == REFERENCE_ENCODING.encode_ordinary(text or "")
        assert row["decoded"] == text_bytes
        tokens = [
            text_bytes[start:end]
            for start, end in pairwise([*row["token_offsets"], len(text_bytes)])
        ]
        assert tokens == REFERENCE_ENCODING.decode_tokens_bytes(row["token_ids"])


def test_unknown_ids_decode_to_null(spark):
    id_lists = [
        [RANKS[b"a"]],
        None,
        [],
        [1, None],
        [-1],
        [len(RANKS)],
        [10**9],
        [RANKS[b"\xe6"]],
    ]
    df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id BIGINT, token_ids ARRAY<INT>"
    ).coalesce(1)
    decoded = column(decode_ids(df, RANKS), "decoded")
    assert decoded == [b"a", None, b"", None, None, None, None, b"\xe6"]


def test_report_hashes_token_ids_and_decoded_bytes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, documents=documents(spark, ["Hello world", None])
    )
    assert [
        tuple(row.values()) for row in records(token_round_trip(spark, input_dir))
    ] == [
        (
            0,
            2,
            hashlib.sha256(b"15496 995").hexdigest(),
            hashlib.sha256(b"Hello world").hexdigest(),
        ),
        (1, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest()),
    ]
