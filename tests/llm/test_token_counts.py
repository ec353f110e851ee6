import math

import pytest
import sentencepiece

from starloom.llm import queries
from starloom.llm.token_counts import (
    BYTE_PENALTY,
    UnigramVocabulary,
    count_tokens,
    read_piece_probabilities,
)
from tests.compare import assert_rows_equal, fetch_sql_rows


def compute_viterbi_segmentation(text, piece_costs, max_piece_length):
    """Return the token count and log probability of the Viterbi segmentation of the full text."""
    data = (" " + text.replace("▁", " ")).encode() if text else b""
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(end - max_piece_length, 0), end)
            if data[start:end] in piece_costs
        )
        best.append(
            min(
                (best[start][0] + piece_costs[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1][1], -best[-1][0] / 2**14


def test_token_counts_match_full_text_viterbi(spark, on_every_corpus):
    log_probs = read_piece_probabilities(
        queries.tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    scores = {
        bytes([byte]): min(log_probs.values()) - BYTE_PENALTY for byte in range(256)
    }
    scores |= {
        piece.replace("▁", " ").encode(): log_prob
        for piece, log_prob in log_probs.items()
    }
    piece_costs = {piece: round(-score * 2**14) for piece, score in scores.items()}
    max_piece_length = max(map(len, scores))

    def check(data_dir):
        rows = fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents")
        expected = [
            (doc_id, *compute_viterbi_segmentation(text, piece_costs, max_piece_length))
            for doc_id, text in rows
        ]
        assert_rows_equal(
            queries.token_counts(spark, data_dir).drop("n_pretokens"), expected
        )

    on_every_corpus(check)


def test_prefers_most_probable_segmentation_over_longest_match(documents):
    vocabulary = UnigramVocabulary(
        {"▁": -1, "▁ab": -2, "▁abc": -9, "cd": -2, "d": -9, "a": -1, "aa": -2}
    )
    counts_df = count_tokens(
        documents(enumerate(["abcd", "abcd abc", "é", "a" * 1001])), vocabulary
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"), [(0, 2), (1, 3), (2, 3), (3, 502)]
    )


def test_rank_based_vocabulary_approximates_sentencepiece_counts(spark, sample_dir):
    path = queries.tokenizer_path(queries.COUNTING_VOCABULARY)
    assert sum(map(math.exp, read_piece_probabilities(path).values())) == pytest.approx(
        1
    )
    texts = [
        text for (text,) in fetch_sql_rows(sample_dir, "SELECT text FROM documents")
    ]
    expected = sum(
        map(len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts))
    )
    actual = sum(
        row.n_tokens for row in queries.token_counts(spark, sample_dir).collect()
    )
    assert actual == pytest.approx(expected, rel=0.06)
