import numpy as np
import pytest

from starloom.llm import embedding_dedup, queries
from starloom.llm.binary_codes import fit_quantiser
from starloom.llm.embedding_dedup import near_duplicate_vectors
from tests.compare import assert_rows_equal
from tests.llm.corpus import find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_search_and_brute_force(spark, vectors, labels, **search_kwargs):
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return near_duplicate_vectors(vectors_df.coalesce(2), **search_kwargs), adjacency


@pytest.mark.parametrize("spread", [0.12, 0.2])
def test_link_counts_match_brute_force_for_large_cluster_and_exact_duplicates(
    spark, spread
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 32))
    vectors[:250] = vectors[0] + spread * rng.standard_normal((250, 32))
    vectors[600:] = vectors[rng.integers(240, 270, 100)] * rng.choice([1, 4], (100, 1))
    vectors = rng.permutation(vectors)
    labels = rng.integers(2, size=700)
    result_df, adjacency = run_search_and_brute_force(
        spark, vectors, labels, block_size=40, recall=0.999999
    )
    component_ids = find_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    assert_rows_equal(
        result_df,
        [
            (i, count, component_ids[i], component_ids[i] == i)
            for i, count in enumerate(adjacency.sum(axis=1))
        ],
    )


def test_dense_cluster_members_are_not_replicated_across_tiles(spark, monkeypatch):
    original_shortlist = embedding_dedup.shortlist
    first_table_row_counts = []

    def counting_shortlist(tiled_df, candidates):
        # Count here because the intermediate tables are deleted when the search finishes.
        first_table_row_counts.append(tiled_df.filter("tile.bucket.table = 0").count())
        return original_shortlist(tiled_df, candidates)

    monkeypatch.setattr(embedding_dedup, "shortlist", counting_shortlist)
    vectors = 1 + 0.05 * np.random.default_rng(4).standard_normal((2000, 16))
    result_df, _ = run_search_and_brute_force(
        spark, vectors, np.zeros(2000, int), block_size=20, recall=0.5
    )
    assert_rows_equal(result_df, [(i, 1999, 0, i == 0) for i in range(2000)])
    assert first_table_row_counts == [2000]


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0), (64, 1.5), (3, 0)])
def test_search_has_high_recall_and_no_false_positives_near_threshold(
    spark, dimensions, offset
):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.standard_normal((300, dimensions)) + offset)
    vectors = np.vstack(
        [
            originals,
            originals + 0.39 * normalize_vectors(rng.standard_normal(originals.shape)),
        ]
    )
    result_df, adjacency = run_search_and_brute_force(
        spark, vectors, np.zeros(600, int), sample_size=200
    )
    counts = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (counts <= adjacency.sum(axis=1)).all()
    assert counts.sum() >= 0.98 * adjacency.sum() > 200


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    sample = normalize_vectors(
        np.random.default_rng(3).standard_normal((2000, 48)) + 0.3
    )
    initial, learned = (
        fit_quantiser(sample, 0.93, 10, 0.99, iterations) for iterations in (0, 16)
    )
    before, after = (
        (sample - quantiser.centre) @ quantiser.rotation
        for quantiser in (initial, learned)
    )
    assert np.allclose(learned.rotation @ learned.rotation.T, np.eye(48))
    assert np.abs((after > 0).mean(axis=0) - 0.5).max() < 0.05
    assert np.sum((np.sign(after) - after) ** 2) < np.sum(
        (np.sign(before) - before) ** 2
    )


def test_invalid_vectors_have_no_matches(spark, odd_corpus):
    expected = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((i, 0, i, True) for i in range(2, 9)),
    ]
    assert_rows_equal(queries.embedding_duplicates(spark, odd_corpus), expected)


def test_handles_nulls_duplicate_rows_and_mismatched_dimensions(spark):
    vector = [1.0, 2.0]
    rows = [
        (5, vector, 1),
        (5, vector, 1),
        (-1, vector, 1),
        (None, vector, 1),
        (2, vector, None),
        (3, vector, None),
    ]
    rows.append((4, [*vector, 0.0], 1))
    unmatched = [(i, 0, i, True) for i in (None, 2, 3, 4)]
    expected = [(5, 1, -1, False), (5, 1, -1, False), (-1, 1, -1, True), *unmatched]
    assert_rows_equal(
        near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)), expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.embedding_duplicates(spark, empty_corpus).collect() == []
