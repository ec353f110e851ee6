"""Token counts under a unigram model, computed by dynamic programming on a trie of pre-tokens.

A text's tokens are its most probable (Viterbi) segmentation into vocabulary pieces. Texts are split into
pre-tokens at boundaries that no piece can span, so each pre-token can be segmented independently.
Each task builds a trie of the distinct pre-tokens in a block of texts, computes one forward score
per node, and reads the counts from the terminal nodes. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import (
    as_bytes,
    dictionary_encode_segments,
    lengths_to_offsets,
    segment_sums,
)
from starloom.llm.texts import compute_text_metrics

# A forward score packs the fixed-point negative log probability (high bits) and the token count (low bits)
# into one integer. The minimum is the most probable segmentation, with ties broken by fewest tokens.
COUNT_BITS, UNITS_PER_NAT = 32, 1 << 14
MISSING_PIECE_COST = 1 << 62
# Scores fit in 64 bits up to this depth. Longer pre-tokens are rare, share few prefixes, and are scored individually.
TRIE_DEPTH = 256
# Log-probability penalty for byte fallback, in nats, relative to the rarest piece.
BYTE_PENALTY = 10.0
SPACE_MARK = "▁"


class UnigramVocabulary:
    """A vocabulary of pieces with natural log probabilities. Byte fallback ensures any text can be segmented."""

    def __init__(self, log_probs: Mapping[str, float]):
        fallback_logp = min(log_probs.values(), default=0.0) - BYTE_PENALTY
        pieces = {bytes([byte]): fallback_logp for byte in range(256)}
        pieces |= {
            piece.replace(SPACE_MARK, " ").encode(): logp
            for piece, logp in log_probs.items()
        }
        self.costs = {
            piece[:end]: MISSING_PIECE_COST
            for piece in pieces
            for end in range(len(piece))
        }
        self.costs |= {
            piece: (round(-logp * UNITS_PER_NAT) << COUNT_BITS) + 1
            for piece, logp in pieces.items()
        }

        # Each piece prefix is a state of a matching automaton. In this sort order, edge i leads to state i + 1.
        prefixes = sorted(self.costs, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._edges = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self.state_costs = np.array(
            [*(self.costs[prefix] for prefix in prefixes), MISSING_PIECE_COST]
        )
        self.inner_pairs = np.zeros(1 << 16, bool)
        self.inner_pairs[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the automaton states after consuming one byte per row, or -1 where no piece has that prefix."""
        is_active = states >= 0
        edge_keys = (states * 256 + next_bytes[:, None])[is_active]
        positions = np.searchsorted(self._edges, edge_keys, "right")
        next_states = np.full(states.shape, -1)
        next_states[is_active] = np.where(
            self._edges[positions - 1] == edge_keys, positions, -1
        )
        return next_states


def read_piece_probabilities(path: str) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models store only ranks, so probabilities are derived using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pretokens``, ``n_tokens`` and the natural ``log_probability`` of its tokens.

    As in SentencePiece, a space is prepended to each text. A null or empty text has no tokens.
    Texts are never truncated. Each input row produces one output row regardless of its id; other
    columns are ignored, and an empty table gives an empty result.
    """
    schema_ddl = "n_pretokens long, n_tokens long, log_probability double"
    counts = compute_text_metrics(
        col("text"), lambda texts: _count_block(texts, vocabulary), schema_ddl
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def _count_block(block: pa.Array, vocabulary: UnigramVocabulary) -> list[np.ndarray]:
    texts = [
        text and b" " + text.replace(SPACE_MARK.encode(), b" ")
        for text in as_bytes(block)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inner_pairs[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens, pretoken_indices = dictionary_encode_segments(data, boundaries)

    scores = np.zeros((len(pretokens), 2), np.int64)
    in_trie = pc.binary_length(pretokens).to_numpy() <= TRIE_DEPTH
    scores[in_trie] = np.column_stack(
        divmod(_trie_scores(pretokens.filter(in_trie), vocabulary), 1 << COUNT_BITS)
    )
    for index in np.flatnonzero(~in_trie):
        scores[index] = divmod(
            _chain_score(pretokens[index].as_py(), vocabulary), 1 << COUNT_BITS
        )

    offsets = np.searchsorted(boundaries, text_offsets)
    costs, n_tokens = (
        segment_sums(column[pretoken_indices], offsets) for column in scores.T
    )
    return [np.diff(offsets), n_tokens, -costs / UNITS_PER_NAT]


def _trie_scores(pretokens: pa.Array, vocabulary: UnigramVocabulary) -> np.ndarray:
    """Compute the forward score at each pre-token's terminal node, building and scoring the trie level by level.

    Each node of a level has a row in ``states`` and ``scores``. Column j holds the automaton state
    for a piece that starts at the node's j-th ancestor, and that ancestor's forward score.
    """
    lengths = pc.binary_length(pretokens).to_numpy()
    data = np.frombuffer(pretokens.buffers()[2], np.uint8)
    starts = lengths_to_offsets(lengths)
    terminal_scores = np.zeros(len(lengths), np.int64)
    active_indices = np.arange(len(lengths))
    nodes = np.zeros(len(lengths), np.int64)
    states = scores = np.zeros((1, 1), np.int64)
    for depth in range(lengths.max(initial=0)):
        children, nodes = np.unique(
            nodes * 256 + data[starts[active_indices] + depth], return_inverse=True
        )
        parents, last_bytes = divmod(children, 256)
        states = vocabulary.advance(states[parents], last_bytes)
        width = np.flatnonzero((states >= 0).any(axis=0))[-1] + 1
        states = states[:, :width]
        scores = scores[parents, :width]
        best_scores = (scores + vocabulary.state_costs[states]).min(axis=1)
        states = np.column_stack([np.zeros_like(best_scores), states])
        scores = np.column_stack([best_scores, scores])
        is_terminal = lengths[active_indices] == depth + 1
        terminal_scores[active_indices[is_terminal]] = best_scores[nodes[is_terminal]]
        active_indices = active_indices[~is_terminal]
        nodes = nodes[~is_terminal]
    return terminal_scores


def _chain_score(pretoken: bytes, vocabulary: UnigramVocabulary) -> int:
    """Score one pre-token with the same recurrence as ``_trie_scores``, using arbitrary-precision integers."""
    best_scores = {0: 0}
    for start in range(len(pretoken)):
        score = best_scores.pop(start)
        for end in range(start + 1, len(pretoken) + 1):
            cost = vocabulary.costs.get(pretoken[start:end])
            if cost is None:
                break
            if cost != MISSING_PIECE_COST and score + cost < best_scores.get(
                end, math.inf
            ):
                best_scores[end] = score + cost
    return best_scores[len(pretoken)]
