"""Near-duplicate detection for embeddings: learned binary codes, multi-index Hamming tables, and an exact rerank.

Identical vectors are deduplicated first. Each substring of a vector's code is its bucket key in one table
(Norouzi, Punjani and Fleet, 2012). Only codes are indexed; a full vector is shuffled only to the
buckets where its code has a candidate match. A pair is evaluated in the first table where it collides, so
each link is counted once, and a task returns counts and a spanning forest instead of pairs. Members
of one tight cluster (a clique) are counted as linked without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import as_lists, batch_slices
from starloom.llm.binary_codes import Quantiser, fit_quantiser
from starloom.llm.cliques import assign_centres, find_centres
from starloom.llm.components import connected_components, merge_roots, with_component
from starloom.llm.samples import bounded_sample, uniform
from starloom.llm.tiles import (
    Pairs,
    assign_tiles,
    group_by_tile,
    pairs_in_tiles,
    shortlist,
)
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

MAX_VALUES_PER_BATCH = 1 << 21
_LINKS_SCHEMA = "node long, n_links long, a long, b long"


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_size: int = 512,
) -> DataFrame:
    """Link each ``embedding`` to those with the same ``label`` and length and cosine similarity >= ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id). There are no
    false positives. ``recall`` is the fraction of links found at the threshold; it is higher for closer
    pairs. The codes are learned from at most ``sample_size`` vectors, but all vectors are indexed.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null or
    non-finite element. A row with a null id gets a null component and is kept. Duplicate rows count
    as one vector, and each gets that vector's result. Different vectors with the same id share a
    component. Other columns are ignored, and empty input gives an empty result.
    """
    result_scratch = ScratchSpace(vectors.sparkSession)
    with ScratchSpace(vectors.sparkSession) as scratch:
        row_hashes, nodes = _distinct_vectors(vectors, scratch)
        links = _find_links(nodes, min_cosine, recall, sample_size, block_size, scratch)
        members = result_scratch.keep(
            _with_link_counts(row_hashes, nodes, links, scratch)
        )
        edges = links.select("a", "b").union(members.select("vec_id", "first_id"))
        components = result_scratch.keep(connected_components(edges, scratch))
    return with_component(members, "vec_id", components).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _distinct_vectors(
    vectors: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each row's 128-bit ``content`` hash (null if invalid), and one ``node`` per hash with its ``copies``."""
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    content_hash = when(
        is_valid,
        array(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2))),
    )
    rows = scratch.keep(rows.withColumn("content", content_hash))
    nodes = scratch.keep(
        rows.filter("content IS NOT NULL")
        .groupBy("content", "label", "embedding")
        .agg(
            F.min("vec_id").alias("first_id"), count_distinct("vec_id").alias("copies")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    return rows.select("vec_id", "content"), nodes


def _with_link_counts(
    row_hashes: DataFrame, nodes: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's ``vec_id`` and, if it has links, ``n_links`` and the ``first_id`` of its exact duplicates."""
    link_counts = scratch.keep(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    counts_by_hash = join_lookup(
        nodes.drop("label", "embedding"), link_counts, ["node"], "left"
    )
    counts_by_hash = counts_by_hash.selectExpr(
        "content", "first_id", "copies - 1 + zeroifnull(n_links) AS n_links"
    )
    linked_hashes = scratch.keep(counts_by_hash.filter("n_links > 0"))
    return join_lookup(row_hashes, linked_hashes, ["content"], "left").drop("content")


def _find_links(
    nodes: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a link count and a spanning forest edge ``a``-``b`` for each tile or clique where a ``node`` has links."""
    num_nodes, dimensions = nodes.agg(count("*"), F.max(size("embedding"))).first()
    if not num_nodes:
        return nodes.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    sample = (
        bounded_sample(nodes, uniform("content"), sample_size, num_nodes)
        .select("embedding")
        .toArrow()
    )
    # Scale the substring length with the input size, so a bucket holds at most a few dozen unrelated vectors.
    substring_bits = min(max(num_nodes.bit_length() - 5, 8), 30)
    sample = _to_unit_vectors(sample["embedding"].combine_chunks(), dimensions)
    quantiser = fit_quantiser(sample, min_cosine, substring_bits, recall)
    centres = find_centres(sample, min_cosine)

    @arrow_udf("code array<int>, centre long")
    def encode(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(embeddings, dimensions)
        columns = as_lists(quantiser.encode(unit_vectors)), assign_centres(
            unit_vectors, centres, min_cosine
        )
        return pa.StructArray.from_arrays(columns, ["code", "centre"])

    encoded = nodes.drop("content").withColumns(
        {"length": size("embedding"), "encoded": encode("embedding")}
    )
    encoded = scratch.keep(encoded.select("*", "encoded.*").drop("encoded"))
    find_candidates = partial(_find_candidate_pairs, quantiser=quantiser)
    candidates = scratch.keep(
        shortlist(_assign_lsh_tiles(encoded, block_size, scratch), find_candidates)
    )
    tiles = group_by_tile(
        join_lookup(candidates, encoded.drop("label", "length"), ["node"])
    )
    verified_links = tiles.mapInArrow(
        partial(_rerank, quantiser=quantiser, min_cosine=min_cosine), _LINKS_SCHEMA
    )
    return scratch.keep(verified_links.union(_clique_links(encoded, scratch)))


def _assign_lsh_tiles(
    encoded: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign codes to tiles in every table, skipping pairs within a bucket's largest clique if it exceeds a block."""
    entries = encoded.select("*", posexplode("code").alias("table", "substring"))
    bucket = struct("label", "length", "table", "substring").alias("bucket")
    members = entries.select(bucket, "node", "code", "centre")
    large_cliques = (
        members.filter("centre > 0")
        .groupBy("bucket", "centre")
        .count()
        .filter(col("count") > block_size)
    )
    largest_cliques = scratch.keep(
        large_cliques.groupBy("bucket").agg(max_by("centre", "count").alias("largest"))
    )
    members = join_lookup(members, largest_cliques, ["bucket"], "left")
    in_largest_clique = expr("centre <=> largest")
    return assign_tiles(members, lit(1), block_size, scratch, in_largest_clique).drop(
        "largest"
    )


def _clique_links(encoded: DataFrame, scratch: ScratchSpace) -> DataFrame:
    keys = ["label", "length", "centre"]
    members = encoded.filter("centre > 0")
    cliques = scratch.keep(
        members.groupBy(*keys).agg(
            F.sum("copies").alias("size"), F.min("first_id").alias("b")
        )
    )
    return join_lookup(members, cliques, keys).selectExpr(
        "node", "size - copies AS n_links", "first_id AS a", "b"
    )


def _pad_embeddings(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _to_unit_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = _pad_embeddings(embeddings, dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_candidate_pairs(tiles: pa.RecordBatch, quantiser: Quantiser) -> Pairs:
    """Yield pairs within the Hamming radius that neither collide in an earlier table nor share a clique."""
    members = tiles["members"].flatten()
    codes = members.field("code").flatten().to_numpy().reshape(-1, quantiser.tables)
    centres = members.field("centre").to_numpy()
    table_ids = np.repeat(
        tiles["tile"].field("bucket").field("table").to_numpy(),
        tiles["members"].value_lengths(),
    )
    for left, right in pairs_in_tiles(tiles):
        no_shared_clique = (centres[left] != centres[right]) | (centres[left] == 0)
        left = left[no_shared_clique]
        right = right[no_shared_clique]
        is_first_collision = (
            quantiser.first_table(codes[left], codes[right]) == table_ids[left]
        )
        yield left[is_first_collision], right[is_first_collision]


def _rerank(
    batches: Iterable[pa.RecordBatch], quantiser: Quantiser, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    vectors_per_chunk = max(MAX_VALUES_PER_BATCH // len(quantiser.centre), 1)
    for batch in batches:
        for chunk in batch_slices(
            batch["members"].value_lengths().to_numpy(), vectors_per_chunk
        ):
            members = batch[chunk]["members"].flatten()
            vectors = _pad_embeddings(members.field("embedding"), len(quantiser.centre))
            nodes, ids, copies = (
                members.field(name).to_numpy()
                for name in ("node", "first_id", "copies")
            )
            norms = np.linalg.norm(vectors, axis=1)
            counts = np.zeros(len(ids), np.int64)
            roots = np.arange(len(ids))
            for left, right in _find_candidate_pairs(batch[chunk], quantiser):
                is_match = (
                    np.vecdot(vectors[left], vectors[right])
                    / (norms[left] * norms[right])
                    >= min_cosine
                )
                left, right = left[is_match], right[is_match]
                np.add.at(counts, left, copies[right])
                np.add.at(counts, right, copies[left])
                merge_roots(roots, left, right)
            yield pa.record_batch(
                {"node": nodes, "n_links": counts, "a": ids, "b": ids[roots]}
            ).filter(counts > 0)
