"""Pack tokenised documents into fixed-length sequences without splitting documents that fit.

Uses best-fit decreasing bin packing, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Chunks are hash-partitioned into groups that are packed independently. Each group
is a large random sample of the corpus, so the overhead is about one partial sequence per group.
"""

import math
import os
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    xxhash64,
)
from tokenizers import Tokenizer

from tickstrata.llm.batches import binary_array, apply_in_slices, split_words
from tickstrata.llm.columns import sanitise_text
from tickstrata.llm.token_cache import TokenCache
from tickstrata.session import shuffle_partitions

TOKEN_ID_BYTES = 4
WORDS_PER_BATCH = 128
WORD_SEPARATOR = "~"
SENTENCE_MARKS = ".,:;!?"
SPACING_PROBE = " It's 2 words,  or\tmore.\r\n\n(Éa) 's 1 2\x0b\x0cend "


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    *,
    end_id: int = 0,
    with_ids: bool = True,
    group_documents: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per chunk with the document id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``ids``, ``sequence_id`` and ``offset``. Other input columns are dropped.

    ``end_id`` is appended to every document, so a null or empty text yields a single one-token
    chunk. Only documents longer than ``capacity`` are split, into full chunks and a remainder.
    Strings that look like special tokens are encoded as ordinary text. ``ids`` holds little-endian
    unsigned 32-bit integers; pass ``with_ids=False`` to omit it and shuffle only the layout.

    Every row is packed, including duplicates and rows with a null id. Ties in length are broken
    by id, so the layout does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so an encoder stored in this dict is reused too.
    # The payload is plain data, which executors can deserialise without this package installed.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = DocumentEncoder(broadcast_state.value["definition"], end_id, capacity)
        return broadcast_state.value.setdefault("encoder", encoder).pieces(texts)

    chunks_col = apply_in_slices(
        encode_batch, "ARRAY<BINARY>", sanitise_text(text_column)
    )
    chunks_df = docs.select(id_column, chunks_col.alias("cut")).select(
        id_column, posexplode_outer("cut").alias("piece", "ids")
    )
    annotated_df = chunks_df.select(
        id_column,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / TOKEN_ID_BYTES).cast("long").alias("length"),
        crc32("ids").alias("ids_crc32"),
        *(["ids"] if with_ids else []),
    )
    n_groups = max(math.ceil(docs.count() / group_documents), 1)
    return _pack_pieces(
        annotated_df, [id_column, "piece", "ids_crc32"], capacity, n_groups
    )


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a max segment tree.

    Leaf r holds r if some sequence has exactly r free tokens, and each internal node holds the
    maximum of its subtree. A best-fit lookup therefore takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence or a new one; return its index and the offset."""
        if self._most_room[1] < length:
            sequence_index = self.count
            remaining = self.capacity
            self.count += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._most_room[2 * node] < length)
            remaining = node - self._leaves
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self.capacity - remaining

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


class DocumentEncoder:
    """Encodes texts as chunks of token ids, loading the tokenizer lazily on each worker."""

    def __init__(self, definition: str, end_id: int, capacity: int):
        self.definition = definition
        self.end_id = end_id
        self.capacity = capacity
        self._tokenizer = self._cache = None
        self._by_word, self._mark_ids = False, {}

    def pieces(self, texts: pa.Array) -> pa.Array:
        """Encode each text, append ``end_id`` and split into chunks of at most ``capacity`` ids."""
        if self._tokenizer is None:
            self._load()
        segments = (
            split_words(texts) if self._by_word else (texts, np.arange(len(texts) + 1))
        )
        ids, bounds = self._cache.encode(*segments)
        ids = np.insert(ids, bounds[1:], self.end_id).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        starts = [
            np.arange(*bounds[row : row + 2], self.capacity)
            for row in range(len(texts))
        ]
        chunks = binary_array(ids, np.concatenate([*starts, bounds[-1:]]))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, starts)], dtype=np.int32), chunks
        )

    def _load(self) -> None:
        """Load the tokenizer and initialise the token cache.

        A tokenizer that drops whitespace encodes words independently, so they can be cached.
        """
        # Disable tokenizer threads by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, *word_ids = self._tokenize([SPACING_PROBE, *SPACING_PROBE.split()])
        self._by_word = probe_ids == b"".join(word_ids)
        self._cache = TokenCache(
            self._tokenize_new if self._by_word else self._tokenize
        )
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            for letter, punct in product(string.ascii_lowercase, SENTENCE_MARKS):
                pretokens = [
                    token for token, _ in pre_tokenizer.pre_tokenize_str(letter + punct)
                ]
                if pretokens == [letter, punct]:
                    [self._mark_ids[letter + punct]] = self._tokenize([punct])

    def _tokenize_new(self, words: list[str]) -> list[bytes]:
        """Tokenise words that missed the cache.

        Where the tokenizer splits off trailing punctuation, look up the word without it, since
        that form is often already cached.
        """
        punct_ids = [self._mark_ids.get(word[-2:]) for word in words]
        stems = [word[:-1] for word in compress(words, punct_ids)]
        word_ids = self._tokenize_words(
            [word for word, ids in zip(words, punct_ids) if not ids]
        )
        if not stems:
            return list(word_ids)
        encoded = self._cache.encode(pa.array(stems), np.arange(len(stems) + 1))
        stem_ids = iter(binary_array(*encoded).to_numpy(zero_copy_only=False))
        return [next(stem_ids) + ids if ids else next(word_ids) for ids in punct_ids]

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _tokenize_words(self, words: list[str]) -> Iterator[bytes]:
        """Tokenise words in separator-joined batches to amortise the per-call overhead.

        That overhead is comparable to encoding one word. Falls back to encoding words individually
        unless the separator token appears exactly once per word boundary.
        """
        sep_ids = np.frombuffer(*self._tokenize([WORD_SEPARATOR]), np.uint32)
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words[start : start + WORDS_PER_BATCH]
            [ids] = self._tokenize([f" {WORD_SEPARATOR} ".join(batch)])
            is_sep = (
                np.frombuffer(ids, np.uint32) == sep_ids if len(sep_ids) == 1 else []
            )
            bounds = [
                -TOKEN_ID_BYTES,
                *(TOKEN_ID_BYTES * np.flatnonzero(is_sep)).tolist(),
                len(ids),
            ]
            if len(bounds) == len(batch) + 1:
                yield from [
                    ids[pos + TOKEN_ID_BYTES : end] for pos, end in pairwise(bounds)
                ]
            else:
                yield from self._tokenize(batch)


def _pack_pieces(
    chunks_df: DataFrame, key_columns: list[str], capacity: int, n_groups: int
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing per group.

    Spark sorts each group by descending length, so a task only keeps open sequences in memory.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = sequences = None
        for batch in batches:
            groups = batch["group"].to_pylist()
            lengths = batch["length"].to_pylist()
            seq_ids, offsets = np.empty((2, len(batch)), np.int64)
            for row, (group, length) in enumerate(zip(groups, lengths, strict=True)):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                sequence_index, offsets[row] = sequences.place(length)
                seq_ids[row] = sequence_index * n_groups + group
            packed = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(seq_ids)
            )
            yield packed.append_column("offset", pa.array(offsets))

    return (
        chunks_df.withColumn(
            "group", pmod(xxhash64(*key_columns), lit(n_groups)).cast("int")
        )
        .repartitionById(
            min(n_groups, shuffle_partitions(chunks_df.sparkSession)), "group"
        )
        .sortWithinPartitions("group", desc("length"), *key_columns)
        .mapInArrow(
            pack_partition,
            f"{chunks_df.schema.toDDL()}, sequence_id BIGINT, offset BIGINT",
        )
    )
