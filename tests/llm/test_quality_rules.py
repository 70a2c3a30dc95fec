"""Test text metrics against a Python reference, and boilerplate removal on example documents."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import column, documents, prose, records
from tests.support import executed_plan
from tickstrata.llm.quality_rules import (
    BoilerplateThresholds,
    apply_quality_rules,
    remove_frequent_lines,
)

FOOTER = "Subscribe to our newsletter, issue 12!"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "#|",
        "😀",
        "\xa0",
        "\x85",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(150)]
    half_repeated = " ".join([prose(1, 15), prose(2, 30), prose(1, 15)])
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        prose(1, 49),
        prose(1, 50),
        half_repeated,
    ]
    texts += [prose(3, 150_000), "spam " * 150_000, "x" * 10**6]
    rows = records(apply_quality_rules(documents(spark, texts)))
    for row, text in zip(rows, texts, strict=True):
        assert counted(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_removes_line_only_on_hosts_where_it_exceeds_threshold(strained):
    variants = [
        FOOTER,
        FOOTER.upper(),
        " subscribe to our  newsletter - issue 345",
        FOOTER,
        FOOTER,
    ]
    texts = [
        f"{prose(n)}\n\n{line}\n{prose(-n - 1)}" for n, line in enumerate(variants * 3)
    ]
    sources = ["five"] * 5 + [None] * 5 + ["four"] * 4 + ["one"]
    rows = records(apply_quality_rules(documents(strained, texts, sources=sources)))
    assert [row["removed_lines"] for row in rows] == [[2]] * 10 + [[]] * 5
    assert rows[0]["clean_text"] == f"{prose(0)}\n\n{prose(-1)}"
    assert rows[0]["n_chars_removed"] == len(FOOTER) + 1
    assert [row["clean_text"] for row in rows[10:]] == texts[10:]
    assert all(row["kept"] for row in rows)


def test_retains_line_exactly_at_share_threshold(spark):
    texts = [prose(n) + f"\n{FOOTER}" * (n < 5) for n in range(20)]
    for max_share, expected_removed in ((0.25, 0), (0.24, 5)):
        cleaned_df = remove_frequent_lines(
            documents(spark, texts), BoilerplateThresholds(max_share=max_share)
        )
        assert sum(map(len, column(cleaned_df, "removed_lines"))) == expected_removed


def test_removes_line_with_high_document_count_regardless_of_host_size(spark):
    footers = [f"\n{FOOTER}"] * 7 + ["\nAll rights reserved."] * 6 + [""] * 987
    texts = [prose(n) + footer for n, footer in enumerate(footers)]
    rows = records(apply_quality_rules(documents(spark, texts)))
    assert [row["clean_text"] for row in rows] == [*map(prose, range(7)), *texts[7:]]
    assert all(row["kept"] for row in rows)


@pytest.mark.parametrize("n_others", [30, 1500])
def test_retains_one_document_per_near_duplicate_group_without_footer(
    strained, n_others
):
    def make_near_duplicate(seed, edited_line):
        return "\n".join(
            prose(seed + n, 20) + " indeed" * (n == edited_line) for n in range(12)
        )

    bodies = [
        make_near_duplicate(seed, edited_line)
        for seed in (5000, 6000)
        for edited_line in range(13)
    ]
    bodies += map(prose, range(n_others))
    docs_df = documents(strained, [f"{body}\n{FOOTER}" for body in bodies])
    filtered_df = apply_quality_rules(docs_df).where("kept")
    assert column(filtered_df, "clean_text") == [bodies[12], *bodies[25:]]


def test_retains_first_near_duplicate_that_passes_other_rules(spark):
    body = prose(99, 48)
    texts = [body, f"{body}\n{body}", *(f"{body}\n{prose(n, 3)}" for n in range(6))]
    filtered_df = apply_quality_rules(
        documents(spark, texts, [0, 1, None, *range(3, 8)])
    ).where("kept")
    assert column(filtered_df, "clean_text") == [texts[3]]


def test_duplicate_texts_and_rows_do_not_count_as_boilerplate(spark):
    text = prose(1) + f"\n{FOOTER}" * 2
    rows = records(
        apply_quality_rules(documents(spark, [text] * 12, [*range(6), *[7] * 6]))
    )
    assert [(row["clean_text"], row["kept"]) for row in rows] == [(text, True)] * 12


def test_rejects_mostly_boilerplate_documents(spark):
    boilerplate = prose(99, 100)
    texts = [
        f"{boilerplate}\n{prose(n, n_words)}"
        for n, n_words in enumerate([0, 5, 30, 60, 200])
    ]
    rows = records(apply_quality_rules(documents(spark, texts)))
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [False, False, False, True, True]


def test_rows_with_duplicate_or_null_ids_are_cleaned_independently(spark):
    texts = [
        f"{FOOTER}\n{prose(n)}" if n % 2 else f"{prose(n)}\n{FOOTER}" for n in range(6)
    ]
    cleaned_df = remove_frequent_lines(
        documents(spark, texts, [1, 1, 1, None, None, None])
    )
    assert sorted(column(cleaned_df, "clean_text")) == sorted(map(prose, range(6)))


def test_filters_long_text_in_linear_time_without_python_udfs(spark):
    long_text = "\n".join(f"{prose(n, 6)}\n{FOOTER}" for n in range(20_000))
    texts = [long_text, *(f"{prose(n)}\n{FOOTER}" for n in range(5))]
    filtered_df = apply_quality_rules(
        documents(spark, texts), max_repeat_percent=90
    ).where("kept")
    assert column(filtered_df, "clean_text")[0] == "\n".join(
        prose(n, 6) for n in range(20_000)
    )
    assert not re.search("Python|Pandas|Arrow", executed_plan(filtered_df))
