r"""Vectorised GPT-2 pre-tokenisation, using array operations instead of a regex.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a character class, refined with two characters of lookahead. Each class
defines a transition function of a small finite-state machine. Function composition is associative,
so a prefix scan computes the state at every position at once. State and class together determine
where each pre-token starts.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstrata.llm.batches import binary_array, raw_bytes

# Whitespace directly before non-whitespace is LEADING_SPACE if it is U+0020, otherwise LAST_BLANK.
# An apostrophe is QUOTE_1 or QUOTE_2 if a one- or two-letter contraction suffix follows.
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = CLASSES = (
    range(8)
)
# State of the current pre-token. OWES_1 and OWES_2 are contractions with 1 or 2 letters remaining.
CLOSED, IN_WORD, IN_NUMBER, IN_OTHER, IN_BLANK, AFTER_SPACE, OWES_1, OWES_2 = STATES = (
    range(8)
)

# Per class: (state after starting a new pre-token, transitions that extend the current one).
OTHER_TRANSITIONS = {IN_OTHER: IN_OTHER, AFTER_SPACE: IN_OTHER}
TRANSITION_RULES = {
    LETTER: (
        IN_WORD,
        {IN_WORD: IN_WORD, AFTER_SPACE: IN_WORD, OWES_2: OWES_1, OWES_1: CLOSED},
    ),
    NUMBER: (IN_NUMBER, {IN_NUMBER: IN_NUMBER, AFTER_SPACE: IN_NUMBER}),
    OTHER: (IN_OTHER, OTHER_TRANSITIONS),
    BLANK: (IN_BLANK, {IN_BLANK: IN_BLANK}),
    LEADING_SPACE: (AFTER_SPACE, {}),
    LAST_BLANK: (CLOSED, {}),
    QUOTE_1: (OWES_1, OTHER_TRANSITIONS),
    QUOTE_2: (OWES_2, OTHER_TRANSITIONS),
}
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Control characters that Arrow treats as whitespace but Unicode does not.
INFORMATION_SEPARATORS = range(0x1C, 0x20)
SURROGATES = range(0xD800, 0xE000)


class Pretokenizer:
    """GPT-2 pre-tokenizer with lookup tables for character classes and composed transitions."""

    def __init__(self):
        self._classes = _classify_code_points()
        self._begins = np.array(
            [[state not in TRANSITION_RULES[c][1] for c in CLASSES] for state in STATES]
        )
        transitions = [
            tuple(
                TRANSITION_RULES[c][1].get(state, TRANSITION_RULES[c][0])
                for state in STATES
            )
            for c in CLASSES
        ]
        # List constant functions first, so that each one's index equals the state it returns.
        functions = list(
            dict.fromkeys([*((state,) * len(STATES) for state in STATES), *transitions])
        )
        while unseen := {
            _compose(f, g) for f in functions for g in functions
        }.difference(functions):
            functions += sorted(unseen)
        self._functions = np.array([functions.index(f) for f in transitions], np.uint16)
        self._composed = np.array(
            [[functions.index(_compose(f, g)) for g in functions] for f in functions],
            np.uint16,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens as byte slices, and each text's bounds within it."""
        data, byte_bounds = raw_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_last = np.zeros(len(code_points) + 1, bool)
        is_last[np.searchsorted(byte_offsets, byte_bounds)] = True
        is_last = is_last[1:]
        classes = self._classify(code_points, is_last)
        prev_states = np.roll(self._scan(classes, is_last), 1)
        starts = byte_offsets[self._begins.take(prev_states * len(CLASSES) + classes)]
        pretokens = binary_array(data, np.append(starts, len(data)))
        return pretokens, np.searchsorted(starts, byte_bounds)

    def _classify(self, code_points: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == BLANK
        run_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_last
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix):
                matches = matches[~is_last[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, classes: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a prefix scan.

        The stride doubles until every prefix is a constant function, independent of earlier input.
        """
        prefixes = self._functions.take(classes)
        stride = 1
        prefixes[is_last] = CLOSED
        prefixes[:1] = self._composed[CLOSED, prefixes[:1]]
        while prefixes.max(initial=0) >= len(STATES):
            pair_indices = prefixes[:-stride] * len(self._composed) + prefixes[stride:]
            prefixes[stride:] = self._composed.take(pair_indices)
            stride *= 2
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _classify_code_points() -> np.ndarray:
    code_points = range(sys.maxunicode + 1)
    characters = pa.array(
        ["" if code in SURROGATES else chr(code) for code in code_points]
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[INFORMATION_SEPARATORS] = OTHER
    return classes
