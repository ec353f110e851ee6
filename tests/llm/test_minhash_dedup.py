import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import hyperminhash, narrow_joins, queries
from starloom.llm.minhash_dedup import (
    SimilarityCriterion,
    drop_near_duplicates,
    near_duplicate_texts,
)
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.corpus import (
    ascii_lower,
    generate_text,
    find_connected_components,
    split_words,
    words,
)


def brute_force_dedup(rows, shingle_size):
    def get_shingles(text):
        tokens = split_words(ascii_lower(text))
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    component_ids = find_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_duplicate_clusters_match_brute_force(spark, on_every_corpus):
    def check(data_dir):
        expected = brute_force_dedup(
            fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents"), 4
        )
        assert_rows_equal(queries.text_duplicates(spark, data_dir), expected)

    on_every_corpus(check)


def test_finds_all_near_threshold_pairs_in_skewed_buckets(
    documents, configure, monkeypatch
):
    monkeypatch.setattr(narrow_joins, "MAX_BROADCAST_ROWS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    rng = random.Random(5)
    template = words(rng, 150)
    long_text = words(rng, 400)

    def make_variant(num_edits):
        edit_positions = set(rng.sample(range(0, 150, 6), num_edits))
        return " ".join(
            f"w{rng.random()}" if index in edit_positions else word
            for index, word in enumerate(template)
        )

    texts = [make_variant(rng.choice([1, 3, 3, 4, 4, 5])) for _ in range(250)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "s t u v w x y",
        "s t u v w x y z",
        "two words",
        "TWO\twords",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_dedup(rows, 5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(near_duplicate_texts(documents(rows), block_size=16), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = (generate_text(random.Random(seed), 200) for seed in range(2))
    expected = [
        (1, text, "x"),
        (3, other_text, "x"),
        (4, None, "x"),
        (5, "", "x"),
        (None, text, "x"),
    ]
    rows = [*expected, expected[0], (2, text + " more", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, node string")
    assert_rows_equal(drop_near_duplicates(docs.coalesce(2)), expected)


@pytest.mark.parametrize("size", [5, 100, 5000])
@pytest.mark.parametrize("similarity", [0, 0.4, 0.8])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size, similarity):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(400, size), dtype=np.uint64
    )
    diff_size = round(size * (1 - similarity))
    sides = np.sort(hashes[:, diff_size // 2 :]), np.sort(
        hashes[:, : size - (diff_size + 1) // 2]
    )
    sketches = [hyperminhash.sketch(side) for side in sides]
    sizes = [np.full(400, side.shape[1]) for side in sides]
    assert hyperminhash.estimate_jaccard(*sketches, *sizes).mean() == pytest.approx(
        similarity, abs=0.012
    )
    if similarity == 0.8:
        assert SimilarityCriterion().may_hold(*sketches, *sizes).all()
        assert np.equal(*map(hyperminhash.band_keys, sketches)).any(axis=1).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    hash_sets = np.sort(
        np.random.default_rng(0).integers(2**64, size=(400, 2000), dtype=np.uint64)
    )
    registers = hyperminhash.sketch(hash_sets)
    observed = (registers[:200, None] == registers[200:]).sum(axis=2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(np.array(2000), np.array(2000)), rel=0.12
    )
