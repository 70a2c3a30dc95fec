"""Test that the permutation is invertible and that shards are balanced and reproducible."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import repeat

from tests.llm.support import documents, records, write_tables
from tests.support import assert_rows, to_tuples
from tickstrata.llm.queries import shuffled_shards
from tickstrata.llm.sharding import Permutation, assign_shards, write_shards


@given(st.integers(0, 700), st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.inverse(positions), indices)


def test_consecutive_indices_spread_uniformly_over_large_domain():
    permutation = Permutation(10**17)
    indices = np.arange(20_000)
    positions = permutation.forward(indices)
    assert np.array_equal(permutation.inverse(positions), indices)
    assert np.bincount(positions // 10**16).min() > 1800
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03


def test_shard_assignment_depends_on_rank_and_seed_not_partitioning(strained):
    df = strained.range(0, 3000, 3).toDF("doc_id")
    positions = Permutation(1000, 4).forward(np.arange(1000)).tolist()
    expected = [
        (3 * rank, position % 7, position // 7)
        for rank, position in enumerate(positions)
    ]
    assert_rows(assign_shards(df, 7, seed=4), expected)
    assert_rows(assign_shards(df.repartition(5), 7, seed=4), expected)
    assert len(set(to_tuples(assign_shards(df, 7, seed=5))) & set(expected)) < 20


def test_null_duplicate_and_long_rows_get_unique_slots(spark, tmp_path):
    texts = [None, "", "é" * 10**6, *["same"] * 47]
    input_dir = write_tables(
        tmp_path, documents=documents(spark, texts, [None, None, 1, *[2] * 47])
    )
    rows = records(shuffled_shards(spark, input_dir))
    assert sorted(24 * row["slot"] + row["shard"] for row in rows) == list(range(50))
    encoded_texts = [(text or "").encode() for text in texts]
    assert Counter((row["size"], row["text_crc32"]) for row in rows) == Counter(
        (len(encoded) + 8, zlib.crc32(encoded)) for encoded in encoded_texts
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("rows", None)}


def test_report_is_computed_from_shuffled_output(spark, tmp_path, monkeypatch):
    def assign_shards_and_alter_text(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn("text", repeat("text", 2))

    monkeypatch.setattr(
        "tickstrata.llm.queries.assign_shards", assign_shards_and_alter_text
    )
    report_df = shuffled_shards(
        spark, write_tables(tmp_path, documents=documents(spark, ["a", "bc"]))
    )
    expected = [(0, 10, zlib.crc32(b"aa")), (1, 12, zlib.crc32(b"bcbc"))]
    assert_rows(report_df.select("doc_id", "size", "text_crc32"), expected)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))
