import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.components import connected_components, merge_roots
from starloom.llm.tiles import assign_tiles, group_by_tile, pairs_in_tiles
from tests.compare import assert_rows_equal
from tests.llm.corpus import find_connected_components


@pytest.fixture
def links():
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)
    ]
    return [
        *zip(chain, chain[1:]),
        *random_edges,
        *((299, leaf) for leaf in range(200, 300)),
    ]


def test_connected_components_on_chain_random_and_star_graphs(spark, scratch, links):
    result_df = connected_components(
        spark.createDataFrame([*links, (5, None)], "a long, b long"), scratch
    )
    assert_rows_equal(
        result_df,
        [
            pair
            for pair in find_connected_components(range(300), links).items()
            if pair[0] != pair[1]
        ],
    )


def test_merge_roots_finds_components_across_edge_batches(links):
    roots = np.arange(300)
    for edge_batch in np.array_split(np.array(links), 3):
        merge_roots(roots, *edge_batch.T)
    assert dict(enumerate(roots)) == find_connected_components(range(300), links)


@pytest.mark.parametrize("settled_from", [20, 1000])
def test_tiles_have_bounded_size_and_cover_each_candidate_pair_once(
    spark, scratch, settled_from
):
    members_df = spark.range(303).selectExpr("IF(id < 3, 1, 2) AS bucket", "id AS node")
    tiles_df = group_by_tile(
        assign_tiles(members_df, lit(1), 30, scratch, col("node") >= settled_from)
    )
    (batch,) = tiles_df.toArrow().combine_chunks().to_batches()
    nodes = batch["members"].flatten().field("node").to_numpy()
    pair_counts = Counter(
        tuple(sorted(pair))
        for indices in pairs_in_tiles(batch)
        for pair in zip(*map(nodes.take, indices))
    )
    expected_pairs = [
        pair
        for pair in [*combinations(range(3), 2), *combinations(range(3, 303), 2)]
        if pair[0] < settled_from
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(batch["members"].value_lengths().to_pylist()) < 100
