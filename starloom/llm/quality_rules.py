"""Heuristic rules that reject low-quality text, based on lazily computed text metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import cached_property

import numpy as np
import regex

from starloom.llm.arrays import window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8
_WORD_WITHOUT_LETTER = regex.compile(
    r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
)


class TextMetrics:
    """Lazily computed metrics for one text. Words are delimited by ASCII whitespace."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(self.text.translate(None, b" \t\n\v\f\r").decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated word 8-gram."""
        ngram_hashes = window_hashes(self.words, REPEAT_WIDTH)
        sorted_hashes = np.sort(ngram_hashes)
        repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(repeated):
            return 0
        starts = np.flatnonzero(
            repeated.take(repeated.searchsorted(ngram_hashes), mode="clip")
            == ngram_hashes
        )
        return int(np.minimum(np.diff(starts), REPEAT_WIDTH).sum()) + REPEAT_WIDTH

    @cached_property
    def n_letterless_words(self) -> int:
        candidates = b" ".join(word for word in self.words if not word[:1].isalpha())
        return len(_WORD_WITHOUT_LETTER.findall(candidates.decode(errors="replace")))

    @cached_property
    def n_echoed_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)


type Rule = Callable[[TextMetrics], bool]

# Each rule returns True if the text should be rejected.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda text: text.n_words < 20,
    "repeated_passages": lambda text: 100 * text.n_repeat_words > 30 * text.n_words,
}
RULES: dict[str, Rule] = {
    **BASE_RULES,
    "many_symbols": lambda text: 100 * text.n_symbols > 10 * text.n_words,
    "odd_word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
    "repeated_lines": lambda text: 100 * text.n_dup_lines > 50 * len(text.lines),
    "few_letters": lambda text: 100 * text.n_letterless_words > 30 * text.n_words,
    "stutter": lambda text: 100 * text.n_echoed_words > 20 * text.n_words,
    "one_word_dominates": lambda text: 100 * text.top_word_count > 30 * text.n_words,
}
