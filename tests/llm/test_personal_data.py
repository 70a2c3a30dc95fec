"""Test PII detection against reference regexes and on obfuscated examples.

All addresses and numbers are synthetic.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import column, documents, prose, records, write_tables
from tickstrata.llm.personal_data import find_personal_data, find_spans, mask_spans
from tickstrata.llm.queries import personal_data_spans

CYRILLIC_A = "\N{CYRILLIC SMALL LETTER A}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
TEXT_FRAGMENTS = [
    *"a.@+-() 019",
    *(
        "255",
        "256",
        "4111 1111 1111 1111",
        "+1 202 555 0143",
        "1.2.3.4",
        "b.org",
        "😀",
        "５",
    ),
    *(" dot ", " at ", "[at]", " one", "plus ", CYRILLIC_A, ZERO_WIDTH),
]


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane dot doe at mail dot example dot net"),
        ("email", "jane.doe at example.com"),
        ("email", "jane @ example.com"),
        ("email", f"j{CYRILLIC_A}ne@ex{CYRILLIC_A}mple.com"),
        ("email", f"ｊａｎｅ＠exam{ZERO_WIDTH}ple．com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 one-one-one-one 1111"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "null drei null, zwei drei eins zwei fünf null eins"),
        ("phone", "+١ ٢٠٢ ٥٥٥–٠١٤٣"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    prefix = f"😀 two (dot) three{ZERO_WIDTH} things; write: "
    text = f"{prefix}{disguised}; thanks"
    assert find_spans(text) == [(kind, len(prefix), len(prefix) + len(disguised), True)]
    assert mask_spans(text, find_spans(text)) == f"{prefix}[{kind.upper()}]; thanks"


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product of one and two.",
        "Find us at example.com or at the door. Come at 5.",
        "dos " * 17,
        "Привет, как дела? Всё хорошо.",
        prose(1, 2000),
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_masks_partly_obfuscated_email_fully_and_does_not_extend_plain_phone():
    text = f"j{CYRILLIC_A}ne@example.com or +1 202 555 0143 one day"
    spans = find_spans(text)
    assert spans == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
        ("phone", 20, 35, False),
    ]
    assert mask_spans(text, spans) == "[EMAIL] or [PHONE] one day"


def test_handles_null_empty_duplicate_and_long_texts(spark):
    prefixes = [
        "a" * 10**6 + "@ ",
        "1" * 10**6 + ".1.1.1 ",
        "one " * 10**5 + "; ",
        "a at " * 10**5 + "; ",
    ]
    texts = [
        None,
        "",
        "a@b.org",
        "a@b.org",
        *(prefix + "a@b.org" for prefix in prefixes),
    ]
    pii_df = find_personal_data(documents(spark, texts, [0, 1, 2, 2, 3, 4, 5, None]))
    assert column(pii_df, "masked_text") == [
        "",
        "",
        *(prefix + "[EMAIL]" for prefix in ["", "", *prefixes]),
    ]


def test_report_counts_and_hashes_only_plain_spans(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, documents=documents(spark, ["10.0.0.1 a@b.org c[at]d.org", None])
    )
    pii_row, null_row = records(personal_data_spans(spark, input_dir))
    assert [pii_row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
        1,
        1,
        0,
        0,
    ]
    assert pii_row["base_sha256"] == hashlib.sha256(b"ip:0:8,email:9:16").hexdigest()
    assert pii_row["spans"] == "ip:0:8,email:9:16,email:17:27"
    assert (null_row["base_sha256"], null_row["spans"]) == (
        hashlib.sha256(b"").hexdigest(),
        "",
    )
