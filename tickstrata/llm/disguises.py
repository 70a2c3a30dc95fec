"""Rewrite rules that deobfuscate identifiers while tracking offsets into the source text.

Each rule replaces the matches of a pattern from left to right. Only replacements that change the
length are recorded, so the offset mapping has no overhead for the text between them.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

# Maps Cyrillic and Greek letters, and punctuation, to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "аеіјкорсухѕһԁԛԝАВЕІЈКМНОРСТУХЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ɑɡ。｡−",
    "aeijkopcyxshdqwABEIJKMHOPCTYXS" "aikvopuABEZHIKMNOPTYX" "ag..-",
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Suffixes used to distinguish domain names from ordinary prose.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|br|ca|ch|nl|ru|cn|jp|example"
)
NATIONAL_NUMBER_DIGITS = range(10, 14)

INVISIBLE_CHARS_PATTERN = r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+"
NON_LATIN_PATTERN = r"[^\x00-\x7f\xc0-\u017f]+"
DOT_WORD_PATTERN = "(?:dot|punkt|point|punto)"
AT_WORD_PATTERN = "(?:at|arobase|arroba)"
NAME = "|".join(DIGITS_BY_NAME)
OBFUSCATED_DOMAIN = (
    rf"(?:[a-z0-9-]++(?:\.| {DOT_WORD_PATTERN} )){{1,8}}(?:{TOP_LEVEL_DOMAINS})\b"
)
PLAIN_DOMAIN = re.compile(
    rf"(?:[a-z0-9-]++\.){{1,8}}(?:{TOP_LEVEL_DOMAINS})\b", re.IGNORECASE
)
EMAIL_LOCAL_PART_HINT = re.compile(r"[A-Za-z][._0-9][A-Za-z0-9._-]*(?<=\w)\Z")
MAX_LOCAL_PART_LENGTH = 64

# One (output_start, output_end, source_start, source_end) tuple per length-changing replacement.
Edits = list[tuple[int, int, int, int]]


@dataclass(frozen=True)
class RewriteRule:
    """A regex pattern and a function that returns the replacement for each match."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Edits]:
        """Return the rewritten text and the edits that map its offsets back to the input."""
        edits: Edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


@dataclass(frozen=True)
class Rewritten:
    """Rewritten text with the edit history that maps its offsets back to the source."""

    text: str
    history: tuple[Edits, ...] = ()

    def through(self, rules: tuple[RewriteRule, ...]) -> "Rewritten":
        """Apply additional rewrite rules in order."""
        text, history = self.text, self.history
        for rule in rules:
            text, edits = rule.apply(text)
            history += (edits,) if edits else ()
        return Rewritten(text, history)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` in the rewritten text to its span in the source."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: Edits, offset: int) -> tuple[int, int]:
    index = bisect_right(edits, offset, key=itemgetter(0))
    _, end, source_start, source_end = edits[index - 1] if index else (0, 0, 0, 0)
    if offset < end:
        return source_start, source_end
    return source_end + offset - end, source_end + offset - end + 1


def _normalize_character(character: str) -> str:
    if character.isdigit():
        return str(unicodedata.digit(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    return unicodedata.normalize("NFKC", character)


def _build_ascii_translation_table() -> dict[int, int]:
    """Map full-width, styled and non-Latin variants to ASCII. All are in Unicode planes 0 and 1."""
    forms = {code: _normalize_character(chr(code)) for code in range(0x80, 0x20000)}
    return {
        code: ord(form)
        for code, form in forms.items()
        if len(form) == 1 and form.isascii()
    }


def _decode_spelled_number(match: re.Match) -> str:
    """Convert digit words to digits, prefixing "+" if the length fits a national phone number."""
    digits = "".join(
        DIGITS_BY_NAME.get(word, "") for word in re.split(r"[ ,-]+", match[0].lower())
    )
    return "+" + digits if len(digits) in NATIONAL_NUMBER_DIGITS else digits


def _decode_bare_at(match: re.Match) -> str:
    """Replace "at" with "@" after a likely email local part or before an obfuscated domain.

    Otherwise it is treated as a preposition, as in "find us at example.com".
    """
    text, start = match.string, match.start()
    local_part_match = EMAIL_LOCAL_PART_HINT.search(
        text, max(start - MAX_LOCAL_PART_LENGTH, 0), start
    )
    return (
        "@"
        if local_part_match or not PLAIN_DOMAIN.match(text, match.end())
        else match[0]
    )


def _make_rewrite_rule(
    pattern: str, replacement: str | Callable[[re.Match], str]
) -> RewriteRule:
    compiled = re.compile(pattern, re.IGNORECASE)
    return RewriteRule(
        compiled, replacement if callable(replacement) else lambda _: replacement
    )


def _build_bracketed_pattern(word: str) -> str:
    return rf"(?=[ \[({{<]) ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


ASCII_TRANSLATION_TABLE = _build_ascii_translation_table() | HOMOGLYPHS
CHARACTER_REWRITE_RULES = (
    RewriteRule(re.compile(INVISIBLE_CHARS_PATTERN), lambda _: ""),
    RewriteRule(
        re.compile(NON_LATIN_PATTERN),
        lambda match: match[0].translate(ASCII_TRANSLATION_TABLE),
    ),
)
WORD_REWRITE_RULES = (
    _make_rewrite_rule(
        rf"\b(?:{NAME})\b(?:(?:[ -]|, )(?:{NAME})\b)*+", _decode_spelled_number
    ),
    _make_rewrite_rule(r"\bplus \+?(?=[0-9])", "+"),
    _make_rewrite_rule(
        rf" {AT_WORD_PATTERN} (?={OBFUSCATED_DOMAIN}|[a-z0-9.-]++{_build_bracketed_pattern(DOT_WORD_PATTERN)})",
        _decode_bare_at,
    ),
    _make_rewrite_rule(rf" @ (?={OBFUSCATED_DOMAIN})", "@"),
    _make_rewrite_rule(_build_bracketed_pattern(f"{AT_WORD_PATTERN}|@"), "@"),
    _make_rewrite_rule(_build_bracketed_pattern(rf"{DOT_WORD_PATTERN}|\."), "."),
    _make_rewrite_rule(rf" (?<=\w ){DOT_WORD_PATTERN} (?=\w)", "."),
)
