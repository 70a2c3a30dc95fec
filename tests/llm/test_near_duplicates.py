"""Test the Chosen Path similarity join against brute-force pairwise Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    brute_force_components,
    column,
    documents,
    prose,
    random_words,
)
from tests.support import assert_rows
from tickstrata.llm import near_duplicates
from tickstrata.llm.chosen_path import LEVELS_PER_SHUFFLE, PathTree, SearchConfig
from tickstrata.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from tickstrata.llm.shingles import SKETCH_SIZE, Shingling


def mutate_words(words, seed, n_changes):
    mutated, rng = list(words), random.Random(seed)
    for index in rng.sample(range(len(mutated)), n_changes):
        mutated[index] = f"new{rng.random()}"
    return " ".join(mutated)


def assert_matches_brute_force(
    spark, texts, ids=None, shingling=Shingling(), **options
):
    word_lists = [(text or "").lower().split() for text in texts]
    width = shingling.n_words
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for w in word_lists
    ]

    def is_linked(i, j):
        similarity = len(shingle_sets[i] & shingle_sets[j]) / len(
            shingle_sets[i] | shingle_sets[j]
        )
        return bool(word_lists[i]) and similarity >= shingling.threshold

    actual_df = jaccard_classes(documents(spark, texts, ids), shingling, **options)
    expected = brute_force_components(ids or range(len(texts)), is_linked)
    assert_rows(actual_df.select("doc_id", "class_id", "n_links"), expected)
    return expected


@pytest.fixture(scope="module")
def mixed_texts():
    """Return texts with sparse and dense clusters, a chain, exact duplicates and a shared passage."""
    sparse_clusters = [
        mutate_words(random_words(n % 6, 150), n, n % 5) for n in range(90)
    ]
    dense_cluster = [
        mutate_words(random_words(10, 300), n, 1 + 4 * (n % 9 == 0)) for n in range(100)
    ]
    chain = [
        " ".join(random_words(11, 500)[start : start + 100])
        for start in range(0, 400, 8)
    ]
    shared_passage_texts = [
        f"{prose(12, 60)} {prose(100 + n, 3 + n)}" for n in range(150)
    ]
    return [
        *sparse_clusters,
        *dense_cluster,
        *chain,
        *shared_passage_texts,
        *dense_cluster[:3],
        *map(prose, range(20, 60)),
    ]


def test_matches_brute_force(spark, mixed_texts):
    expected = assert_matches_brute_force(spark, mixed_texts)
    assert len({n_links for _, _, n_links in expected}) > 10


def test_matches_brute_force_when_buckets_and_clusters_exceed_task_limits(
    strained, mixed_texts
):
    search_config = SearchConfig(small_bucket=4, task_bucket=60)
    assert_matches_brute_force(
        strained, mixed_texts, search=search_config, block_texts=16
    )


def test_matches_brute_force_with_custom_shingle_size_and_threshold(spark, mixed_texts):
    assert_matches_brute_force(spark, mixed_texts[::3], shingling=Shingling(3, 0.45))


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_doc_words = random_words(1, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "One ",
        "one two",
        prose(2),
        prose(2),
        prose(2).upper(),
    ]
    texts += [
        prose(3, 104),
        prose(3, 84),
        prose(4, 104),
        prose(4, 83),
        prose(5),
        prose(6),
    ]
    texts += [
        " ".join(long_doc_words),
        mutate_words(long_doc_words, 0, 50),
        prose(1, 100_000),
        prose(7),
        prose(7),
    ]
    ids = [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        None,
        10,
        11,
        12,
        13,
        14,
        14,
        16,
        17,
        18,
        None,
        None,
    ]
    expected = assert_matches_brute_force(spark, texts, ids)
    assert expected[11] == (11, 10, 1) and expected[13] == (13, 13, 0)


def test_keeps_exactly_one_row_per_duplicate_class(spark):
    texts = [
        prose(1, 200),
        prose(1, 199),
        prose(1, 199),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [5, 3, 3, None, None, 8, 9, 3])
    )
    expected = [(3, prose(1, 199)), (3, prose(3)), (8, None), (9, ""), (None, prose(2))]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    compared_row_counts = []

    def spy_on_tally(members_df, *args, original_tally=near_duplicates.tally_in_tiles):
        compared_row_counts.append(members_df.filter("NOT guest").count())
        return original_tally(members_df, *args)

    monkeypatch.setattr(near_duplicates, "tally_in_tiles", spy_on_tally)
    texts = [mutate_words(random_words(1, 150), n, 1) for n in range(3000)]
    actual_df = jaccard_classes(
        documents(spark, texts), search=SearchConfig(task_bucket=1000)
    )
    assert column(actual_df, "n_links") == [2999] * 3000 and compared_row_counts == [0]


def test_pair_collision_rate_matches_survival_probability():
    rng, n_pairs = np.random.default_rng(0), 4000
    sketches = rng.integers(2**16, size=(2, n_pairs, SKETCH_SIZE), dtype=np.uint16)
    sketches[1] = np.where(rng.random(sketches[0].shape) < 0.8, *sketches)
    tree = PathTree(0.8, SearchConfig())
    roots = [[n] for n in range(n_pairs)]
    bucket_assignments = []
    for side in sketches:
        batch = {
            "node": range(n_pairs),
            "sketch": [row.tobytes() for row in side],
            "paths": roots,
        }
        [buckets] = tree.descend([pa.record_batch(batch)])
        bucket_assignments.append(
            {(row["node"], row["path"]) for row in buckets.to_pylist()}
        )
    collision_rate = (
        len({node for node, _ in bucket_assignments[0] & bucket_assignments[1]})
        / n_pairs
    )
    assert collision_rate == pytest.approx(
        tree.survival(0.8, LEVELS_PER_SHUFFLE), abs=0.03
    )


def test_required_runs_increase_with_recall_and_tree_depth():
    low_recall = PathTree(0.8, SearchConfig(recall=0.9))
    high_recall = PathTree(0.8, SearchConfig())
    assert (
        low_recall.runs_needed(3)
        < high_recall.runs_needed(3)
        < high_recall.runs_needed(9)
    )
