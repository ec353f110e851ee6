"""Encode texts as token ids using a ``tokenizers`` file, with a per-task cache of encoded words."""

from __future__ import annotations

import json
import string
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    as_bytes,
    dictionary_encode_segments,
    lengths_to_offsets,
    concat_ranges,
)

CACHE_BYTES = 16 << 20
_BYTES_PER_ENTRY = 32
WORDS_PER_CALL = 1024
_PUNCTUATION = ".,;:!?\n"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# A plain word consists only of short pre-tokens, each a space followed by letters.
_PLAIN_WORD = r"^( \pL+)+$"
_MAX_PLAIN_BYTES = 200


class TokenizerFile(NamedTuple):
    """A tokenizer's JSON definition and, for a standard byte-level BPE, its mapping from token bytes to ids."""

    definition: str
    byte_ranks: dict[bytes, int] | None


def read_tokenizer(path: str) -> TokenizerFile:
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition := tokenizer.to_str())
    return TokenizerFile(
        definition,
        _byte_ranks(config["model"]) if _is_standard_byte_level(config) else None,
    )


def _is_standard_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE that splits only on the default regex and whose token ids follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(map(_crosses_word_boundary, config["added_tokens"]))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            a < b
            for a, b in pairwise(
                model["vocab"]["".join(pair)] for pair in model["merges"]
            )
        )
    )


def _crosses_word_boundary(added: dict) -> bool:
    content = added["content"]
    flags = (added["lstrip"], added["rstrip"], added["single_word"])
    return (
        any(flags)
        or content[0].isalpha()
        or not set(content).isdisjoint(" " + _PUNCTUATION)
    )


def _byte_ranks(model: dict) -> dict[bytes, int]:
    # A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    non_printable = [byte for byte in range(256) if chr(byte) not in model["vocab"]]
    to_latin = dict(enumerate(non_printable, 256))
    tokens = [
        *(token for token in model["vocab"] if len(token) == 1),
        *map("".join, model["merges"]),
    ]
    return {
        token.translate(to_latin).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class MemoisedTokenizer:
    """A caching tokenizer that returns the same ids as encoding full texts without adding special tokens.

    A standard byte-level tokenizer always starts a pre-token at a space that follows a visible ASCII
    character or precedes an ASCII letter, and at a ``_PUNCTUATION`` character that follows an ASCII letter,
    so texts are split into words at those boundaries. Plain words are encoded with ``tiktoken``, which applies
    the same merges several times faster. For any other kind of tokenizer, texts are not split.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(tokenizer_file.definition)
        self._merger = None
        if ranks := tokenizer_file.byte_ranks:
            self._merger = tiktoken.Encoding(
                "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(int)
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, "<u4")
        self._lengths = np.zeros(0, int)

    def encode(self, block: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a block."""
        words, indices_by_text = self._cut(block)
        cache_indices = self._remember(words)
        starts = lengths_to_offsets(self._lengths)[cache_indices]
        lengths = self._lengths[cache_indices]
        encoded = [
            self._ids[concat_ranges(starts[indices], lengths[indices])]
            for indices in indices_by_text
        ]
        self._trim()
        return encoded

    def _cut(self, block: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        """Split a block into words, returning the distinct words and each text's indices into them."""
        texts = [text.decode(errors="replace").encode() for text in as_bytes(block)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._merger:
            previous = data[:-2]
            current = data[1:-1]
            is_letter = _IS_LETTER[data]
            adjacent_to_ascii = (previous > ord(" ")) & (
                previous <= ord("~")
            ) | is_letter[2:]
            is_boundary[1:-2] = (
                current == ord(" ")
            ) & adjacent_to_ascii | _IS_PUNCTUATION[current] & is_letter[:-2]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_indices = dictionary_encode_segments(data, boundaries)
        return words.cast(pa.large_string()), np.split(
            word_indices, boundaries.searchsorted(text_offsets[1:-1])
        )

    def _trim(self) -> None:
        """Trim the cache to ``CACHE_BYTES``, keeping the oldest entries since they include the common words."""
        entry_sizes = pc.binary_length(self._words).to_numpy() + _BYTES_PER_ENTRY
        n_retained = int(np.cumsum(entry_sizes).searchsorted(CACHE_BYTES))
        self._words, self._lengths = (
            self._words[:n_retained],
            self._lengths[:n_retained],
        )
        self._ids = self._ids[: self._lengths.sum()]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        # Look up the cached words in the input words, so the hash table is built on the smaller side.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= (pc.binary_length(words).to_numpy()[misses] <= _MAX_PLAIN_BYTES) & (
            self._merger is not None
        )
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.take(indices)
            encoded = [
                encode(new_words[i : i + WORDS_PER_CALL])
                for i in range(0, len(new_words), WORDS_PER_CALL)
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._lengths = map(
                np.concatenate, zip((self._ids, self._lengths), *encoded)
            )
        return cache_indices

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._merger.encode_to_numpy(
            "".join(words.to_numpy(zero_copy_only=False))
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return ids, np.diff(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets)
        )

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word."""
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
