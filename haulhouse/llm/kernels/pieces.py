r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are identical to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character has a class, and each class defines a transition function of a small finite-state machine.
Function composition is associative, so a prefix scan computes the state before every character at once.
"""

from enum import IntEnum

import numpy as np
import pyarrow.compute as pc

from haulhouse.llm.kernels.buffers import texts_from_buffers

# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Information separators, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)
_SURROGATES = slice(0xD800, 0xE000)


class _CharClass(IntEnum):
    """Character classes. Those after BLANK depend on the following characters, so transitions need no lookahead."""

    (
        LETTER,
        NUMBER,
        SYMBOL,
        BLANK,
        LEADING_SPACE,
        LAST_BLANK,
        SHORT_CONTRACTION,
        LONG_CONTRACTION,
    ) = range(8)


class _State(IntEnum):
    """Pre-tokenizer states. The first four represent a run of the `_CharClass` with the same value."""

    LETTERS, NUMBERS, SYMBOLS, BLANKS, AFTER_SPACE, CLOSED, ONE_TO_GO, TWO_TO_GO = (
        range(8)
    )


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of `char_class`, and whether that character starts a new piece."""
    if char_class == _CharClass.LETTER and state in (
        _State.TWO_TO_GO,
        _State.ONE_TO_GO,
    ):
        return _State.ONE_TO_GO if state == _State.TWO_TO_GO else _State.CLOSED, False
    if char_class in (_CharClass.SHORT_CONTRACTION, _CharClass.LONG_CONTRACTION):
        if state in (_State.SYMBOLS, _State.AFTER_SPACE):
            return _State.SYMBOLS, False
        return (
            _State.ONE_TO_GO
            if char_class == _CharClass.SHORT_CONTRACTION
            else _State.TWO_TO_GO
        ), True
    if char_class == _CharClass.LEADING_SPACE:
        return _State.AFTER_SPACE, True
    if char_class == _CharClass.LAST_BLANK:
        return _State.CLOSED, True
    return char_class, state not in (char_class, _State.AFTER_SPACE)


class PreTokenizer:
    """Finds piece boundaries using lookup tables of code point classes and composed transition functions."""

    def __init__(self):
        self._classes = _code_point_classes()
        # Function k handles class k. Function len(_CharClass) + k handles class k at the start of a text.
        transitions = [
            [_transition(state, char_class) for state in _State]
            for char_class in _CharClass
        ]
        transitions += [
            [_transition(_State.CLOSED, char_class)] * len(_State)
            for char_class in _CharClass
        ]
        functions = [
            tuple(int(next_state) for next_state, _ in row) for row in transitions
        ]
        for first in functions:
            for second in functions[: len(transitions)]:
                if (
                    composed := tuple(second[state] for state in first)
                ) not in functions:
                    functions.append(composed)
        # Both tables are indexed by two adjacent bytes: the ids of the first and second functions applied.
        self._composed = np.zeros((256, 256), np.uint8)
        self._begins = np.zeros((256, 256), bool)
        for first_id, first in enumerate(functions):
            for second_id, second in enumerate(functions):
                self._composed[second_id, first_id] = functions.index(
                    tuple(second[state] for state in first)
                )
            self._begins[: len(transitions), first_id] = [
                row[first[_State.CLOSED]][1] for row in transitions
            ]

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each piece's start offset and the final end offset. `data` must be concatenated valid UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 2, bool)
        is_text_boundary[np.searchsorted(byte_offsets, offsets)] = True
        functions = self._classify(code_points, is_text_boundary)
        functions[is_text_boundary[: len(code_points)]] += len(_CharClass)
        function_pairs = np.empty((len(code_points), 2), np.uint8)
        function_pairs[:, 0], function_pairs[:, 1] = (
            np.roll(self._scan(functions), 1),
            functions,
        )
        return np.append(
            byte_offsets[np.flatnonzero(self._begins.take(function_pairs.view("<u2")))],
            len(data),
        )

    def _classify(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == int(_CharClass.BLANK)
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_boundary[1 : len(code_points)]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "),
            int(_CharClass.LEADING_SPACE),
            int(_CharClass.LAST_BLANK),
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            classes[matches] = (
                _CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else _CharClass.LONG_CONTRACTION
            )
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix of `functions` in linear work and logarithmic depth (Ladner and Fischer, 1980)."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose_pairs(functions))
        prefixes[2::2] = self._compose_pairs(prefixes[1:])
        return prefixes

    def _compose_pairs(self, functions: np.ndarray) -> np.ndarray:
        return self._composed.take(functions[: len(functions) // 2 * 2].view("<u2"))


def _code_point_classes() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[_SURROGATES] = code_points[_SEPARATORS] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = texts_from_buffers(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast("large_string")
    classes = np.full(len(code_points), _CharClass.SYMBOL, np.uint8)
    predicates = {
        _CharClass.LETTER: pc.utf8_is_alpha,
        _CharClass.NUMBER: pc.utf8_is_numeric,
        _CharClass.BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    return classes
