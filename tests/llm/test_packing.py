import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.bin_packing import assign_bins, best_fit_decreasing, improve
from starloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starloom.llm.token_ids import MemoisedTokenizer, read_tokenizer
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    piece_lengths = defaultdict(list)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sum(piece_lengths[sequence_id])
        piece_lengths[sequence_id].append(length)
    return list(map(sum, piece_lengths.values()))


def test_pieces_match_tokenizer_ids_and_pack_no_worse_than_best_fit(
    spark, on_every_corpus, tokenizer
):
    def check(data_dir):
        expected = []
        for doc_id, text in fetch_sql_rows(
            data_dir, "SELECT doc_id, text FROM documents"
        ):
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            )
            ends = range(len(ids), 0, -1024)[::-1]
            for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                expected.append(
                    (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
                )
        packed_df = queries.packed_sequences(spark, data_dir)
        assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
        lengths = get_sequence_lengths(packed_df)
        assert max(lengths, default=0) <= 1024
        assert len(lengths) <= len(
            best_fit_decreasing([row[3] for row in expected], 1024)
        )

    on_every_corpus(check)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    reference = Tokenizer.from_file(queries.tokenizer_path(name))
    memoised = MemoisedTokenizer(read_tokenizer(queries.tokenizer_path(name)))
    fragments = st.sampled_from(
        [
            " ",
            " ",
            "\n",
            " ",
            " ",
            "a",
            "Z",
            "'s",
            "'",
            "é",
            "7",
            ".",
            "😀",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in memoised.encode(pa.array(texts))] == expected

    check()


def test_bpe_merges_match_reference_for_vocabulary_and_random_compounds(tokenizer):
    tokenizer_file = read_tokenizer(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    tokens = [
        token.decode(errors="ignore").strip() for token in tokenizer_file.byte_ranks
    ]
    text = " ".join(
        [*tokens, *map("".join, np.random.default_rng(0).choice(tokens, (20_000, 2)))]
    )
    assert (
        MemoisedTokenizer(tokenizer_file).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 5, 4, 4, 3, 3, 3, 3] * 30
    assert len(best_fit_decreasing(sizes, 10)) == 100
    assert len(improve(best_fit_decreasing(sizes, 10), 10, 64)) == 90


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=80))
def test_local_search_never_exceeds_capacity_or_adds_bins(sizes):
    bin_loads = np.bincount(assign_bins(np.array(sizes), 40, 64), sizes)
    assert 0 < bin_loads.min() and bin_loads.max() <= 40
    assert len(bin_loads) <= len(best_fit_decreasing(sizes, 40))


def test_packing_distributes_duplicate_rows_across_shards_and_preserves_columns(spark):
    packed_df = pack_pieces(
        spark.range(2000).selectExpr("4 AS length", "'x' AS place", "0 AS offset"),
        16,
        shard_size=500,
    )
    assert packed_df.columns == ["length", "place", "sequence_id", "offset"]
    lengths = get_sequence_lengths(packed_df)
    assert sum(lengths) == 8000 and 500 < len(lengths) < 505


def test_oversized_or_null_length_pieces_raise(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(17,), (None,), (16,)], "length int"), 16)


def test_assembled_sequences_match_document_token_ids_and_offsets(documents, tokenizer):
    texts = ["one two three", "", "four five", "six seven eight nine ten"]
    pieces_df = tokenize_and_split(
        documents(enumerate(texts)),
        queries.tokenizer_path(queries.PACKING_TOKENIZER),
        7,
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 7)).collect()
    assert len(sequences) == 2
    for row in sequences:
        encoded_docs = [
            [*tokenizer.encode(texts[doc_id]).ids, 2] for doc_id in row.doc_ids
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == sum(encoded_docs, [])
        assert row.offsets == list(accumulate(map(len, encoded_docs[:-1]), initial=0))
