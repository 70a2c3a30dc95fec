"""Test licence detection on reformatted, respelt and altered texts with fictional copyright holders."""

import re
import textwrap
from importlib import resources

from tests.llm.support import column, documents, prose, records
from tests.support import executed_plan
from tickstrata.literals import create_local_dataframe
from tickstrata.llm.licences import scan_licences

FILES = resources.files("tickstrata.llm").joinpath("licence_texts").iterdir()
TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in FILES
}


def get_detected_licences(spark, texts, ids=None, catalogue_df=None):
    rows = records(scan_licences(documents(spark, texts, ids), catalogue_df))
    return [(row["licence"], row["licences"]) for row in rows]


def test_detects_all_known_licences_in_uppercase_code_comments(spark):
    texts = [
        textwrap.indent(f"© 2031 Ann Other\n{text}".upper(), " * ")
        for text in TEXTS.values()
    ]
    scanned_df = scan_licences(documents(spark, texts))
    assert column(scanned_df, "licence") == list(TEXTS)
    assert not re.search("Python|Pandas|Arrow", executed_plan(scanned_df))


def test_accepts_formatting_and_spelling_variants_but_rejects_wording_changes(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    texts = [
        "The MIT License (MIT)\r\n\r\nCopyright (c) 2030-2031 Ann Other\r\n\r\n"
        + mit_variant,
        textwrap.fill(mit, 12, break_long_words=False),
        "Copyright 2031 Ann\nAll rights reserved.\n"
        + bsd.replace("copyright holder", "copyright\nowner"),
        mit.replace("free of charge", "for a fee"),
        mit + "The Software shall not be used on Sundays.",
    ]
    assert [full_match for full_match, _ in get_detected_licences(spark, texts)] == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        None,
        None,
    ]


def test_notices_match_only_entire_lines_or_paragraphs(spark):
    texts = [
        f"{prose(1)}\nLicensed under CC BY-NC 4.0.\n{prose(2)}\nreleased under the MIT licence",
        f"{prose(1)}\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n",
        "Licensed under the Apache License, Version 2.0.",
        "This text is not released under the MIT License.",
    ]
    expected = [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["GPL-3.0"]),
        ("Apache-2.0", ["Apache-2.0"]),
    ]
    assert get_detected_licences(spark, texts) == [*expected, (None, [])]


def test_handles_edge_cases_with_custom_catalogue(strained):
    entries = [
        ("B", "Do as you like."),
        ("A", "DO AS YOU LIKE"),
        ("C", "..."),
        (None, "x"),
        ("D", None),
    ]
    catalogue_df = create_local_dataframe(
        strained, entries, "licence STRING, text STRING"
    )
    long_text = (
        prose(1, 100_000).replace(" ", "\n") + "\n" + "-" * 10**6 + "\ndo as you like"
    )
    texts = [None, "", "...", "x", "Do as you like!", "Do as you like!", long_text]
    actual = get_detected_licences(
        strained, texts, [0, 1, 2, 3, 4, 4, None], catalogue_df
    )
    assert actual == [*[(None, [])] * 4, ("A", ["A"]), ("A", ["A"]), (None, ["A"])]
