"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The same patterns run on the original text, again after normalising homoglyphs and invisible
characters, and again after decoding spelled-out digits and obfuscated symbols. Span offsets always
refer to the original text.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickstrata.llm.batches import apply_in_slices
from tickstrata.llm.columns import sanitise_text, with_struct_fields
from tickstrata.llm.disguises import (
    CHARACTER_REWRITE_RULES,
    WORD_REWRITE_RULES,
    Rewritten,
)

# A match that fails at the start of a run fails everywhere in it. (*SKIP) avoids those retries,
# which keeps the search linear without changing the results.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PII_KINDS = tuple(PATTERNS)
CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)
PII_RESULT_SCHEMA = (
    "pii_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>,"
    " masked_text STRING"
)


class Span(NamedTuple):
    """A PII match covering ``[start, end)``, in code points of the original text."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add ``pii_spans`` (see ``find_spans``) and ``masked_text`` (see ``mask_spans``).

    Null text is treated as empty and has no spans. Rows are processed independently, without a
    shuffle and in time linear in their length, so duplicate rows get the same result.
    """
    result_type = to_arrow_type(StructType.fromDDL(PII_RESULT_SCHEMA))

    def detect_and_mask(texts: pa.Array) -> pa.Array:
        results = ((text, find_spans(text)) for text in texts.to_pylist())
        return pa.array(
            [(spans, mask_spans(text, spans)) for text, spans in results], result_type
        )

    return with_struct_fields(
        docs,
        apply_in_slices(detect_and_mask, PII_RESULT_SCHEMA, sanitise_text(text_column)),
    )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by start offset and then in ``PII_KINDS`` order.

    Matches in the original text are always kept. An obfuscated match is added unless a span of the
    same kind covers it. An already valid number is not extended by a following word such as "one".
    """
    original = Rewritten(text)
    normalized = original.through(CHARACTER_REWRITE_RULES)
    deobfuscated = normalized.through(WORD_REWRITE_RULES)
    spans = []
    for kind in PII_KINDS:
        matches = [
            Span(kind, start, end, False)
            for start, end in _find_valid_matches(kind, text)
        ]
        if normalized.text != text:
            matches = _add_obfuscated_spans(matches, kind, normalized, may_overlap=True)
        if deobfuscated.text != normalized.text:
            matches = _add_obfuscated_spans(
                matches, kind, deobfuscated, may_overlap=kind == "email"
            )
        spans += matches
    return sorted(spans, key=lambda span: span.start)


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the first.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _add_obfuscated_spans(
    spans: list[Span], kind: str, rewritten: Rewritten, may_overlap: bool
) -> list[Span]:
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    new_spans = []
    for match_start, match_end in _find_valid_matches(kind, rewritten.text):
        start, end = rewritten.source_span(match_start, match_end)
        is_covered = max_ends[bisect_right(starts, start)] >= end
        overlaps = max_ends[bisect_left(starts, end)] > start
        all_same_digit = (
            kind in ("card", "phone")
            and len(set(_extract_digits(rewritten.text[match_start:match_end]))) == 1
        )
        if not is_covered and not all_same_digit and (may_overlap or not overlaps):
            new_spans.append(Span(kind, start, end, True))
    return sorted(spans + new_spans)


def _find_valid_matches(kind: str, text: str) -> list[tuple[int, int]]:
    if kind == "email" and "@" not in text:
        return []
    return [
        match.span()
        for match in PATTERNS[kind].finditer(text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in candidate.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        digits = _extract_digits(candidate)
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            len(digits) in CARD_DIGITS
            and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
        )
    return kind == "email" or len(_extract_digits(candidate)) in PHONE_DIGITS


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]
