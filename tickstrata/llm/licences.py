"""Licence detection by matching digests of canonicalised text.

Canonicalisation follows the SPDX matching guidelines: case, whitespace, punctuation, comment
markers, copyright lines and spelling variants are ignored, and all other words must match. A
licence with one modified clause is therefore not recognised, as a compliance scan requires. Only
built-in Spark functions are used; no Python runs on the executors.
"""

from functools import reduce
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sort_array,
    split,
    when,
)

from tickstrata.literals import create_local_dataframe
from tickstrata.llm.columns import attach, digest, sanitise_text
from tickstrata.sinks.scratch import materialize

# Matches copyright notices, but not sentences that happen to wrap at the word "copyright".
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}©(\n]*+"
    r"(?:copyright\h*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)\h*+[0-9]{4}).*"
)
# Spelling variants that the SPDX guidelines treat as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Optional titles for the texts in ``licence_texts``, which are stored without them.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License", "The ISC License"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "Zlib": ("zlib License",),
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# One-line notices are built from a subject, a verb and a licence name variant.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("2.0",)),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("4.0",)),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "CC0": ("Creative Commons Zero", ("1.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("2.0",)),
}
RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def scan_licences(
    docs: DataFrame, known: DataFrame | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Detect known licences in each document.

    Adds ``licence``, the licence matching the full text, or null; and ``licences``, a sorted array
    of all licences matching the full text or any complete paragraph or line.

    ``known`` has ``licence`` and ``text`` columns and defaults to ``load_known_licences``. If
    several names share a canonical text, the first in sort order is used. Null, empty and
    punctuation-only texts match nothing. Only the text is read, so duplicate rows get the same
    result.

    Texts are hashed during the scan, so the lookup join only handles digests.
    """
    catalogue = compute_licence_digests(
        load_known_licences(docs.sparkSession) if known is None else known
    )
    # The built-in table has only a few thousand rows, so broadcast it. Materialize a custom table
    # so that Spark can choose the join strategy from its stored size.
    catalogue = broadcast(catalogue) if known is None else materialize(catalogue)
    text = sanitise_text(text_column)
    normalized_text = col("bare")
    paragraphs, lines = (
        split(normalized_text, separator) for separator in (r"\n{2,}", "\n")
    )
    segments = array_distinct(concat(array(normalized_text), paragraphs, lines))
    matches = (
        docs.select(digest(text).alias("key"), _normalize_lines(text).alias("bare"))
        .select("key", posexplode_outer(segments).alias("number", "part"))
        .select(
            "key", "number", digest(_normalize_spelling(col("part"))).alias("digest")
        )
        .join(catalogue, col("digest").eqNullSafe(col("known_digest")))
        .groupBy("key")
        .agg(
            F.min(when(col("number") == 0, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )
    scanned_docs = attach(docs, digest(text), matches)
    return scanned_docs.withColumn("licences", coalesce("licences", array()))


def canonicalize_text(text: Column) -> Column:
    """Lowercase, drop copyright lines, keep only letters and digits, and normalise spelling."""
    return _normalize_spelling(_normalize_lines(text))


def compute_licence_digests(known: DataFrame) -> DataFrame:
    """Return one ``licence`` per ``known_digest``, skipping null names and empty canonical text."""
    canonical = known.select(
        "licence", canonicalize_text(sanitise_text("text")).alias("canonical")
    )
    return (
        canonical.filter(col("licence").isNotNull() & (col("canonical") != ""))
        .groupBy(digest(col("canonical")).alias("known_digest"))
        .agg(F.min("licence").alias("licence"))
    )


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load common licences by SPDX id: full texts with and without optional parts, and notices."""
    rows, names_by_licence = [RIGHTS_RESERVED], {}
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles, rights_notices = ("", *TITLES.get(licence, ())), (
            "",
            RIGHTS_RESERVED[1],
        )
        bodies = {text, "".join(text.partition(END_OF_TERMS)[:2])}
        rows += [
            (licence, "\n".join(parts))
            for parts in product(titles, rights_notices, bodies)
        ]
        names_by_licence[licence] = [licence, f"the {licence} License"]
    for family, (title, versions) in VERSIONED_NAMES.items():
        for version in versions:
            names_by_licence[f"{family}-{version}"] = _build_name_variants(
                family, title, version
            )
    for licence, name_variants in names_by_licence.items():
        notices = product(NOTICE_SUBJECTS, NOTICE_VERBS, name_variants)
        rows += [(licence, " ".join(notice)) for notice in notices]
        rows += [(licence, f"SPDX-License-Identifier: {licence}")]
    return create_local_dataframe(spark, rows, "licence STRING, text STRING")


def _build_name_variants(family: str, title: str, version: str) -> list[str]:
    names = [f"{family} {version}", f"the {family} {version} License"]
    if family.startswith("CC"):
        return names + [
            f"a {title} {version} {scope} License" for scope in ("", "International")
        ]
    for number in sorted({version, version.removesuffix(".0")}):
        names += [
            f"the {title}, version {number}",
            f"the {title} v{number}",
            f"{family}v{number}",
        ]
    return names


def _normalize_lines(text: Column) -> Column:
    without_copyright = regexp_replace(lower(text), COPYRIGHT_LINE, "")
    return regexp_replace(
        replace(without_copyright, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _normalize_spelling(normalized_text: Column) -> Column:
    def apply_replacement(text: Column, replacement: tuple[str, str]) -> Column:
        return replace(text, *map(lit, replacement))

    return reduce(
        apply_replacement, [("\n", ""), *EQUIVALENT_SPELLINGS.items()], normalized_text
    )
