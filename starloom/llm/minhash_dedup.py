"""Near-duplicate detection with banded HyperMinHash sketches, verifying every match on the full shingle sets.

Texts with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, one per
band. A bucket's smallest member is its pivot, and buckets with the same pivot are merged, so near-duplicates
that share most of their bands are compared a few times instead of once per band. Matching takes two passes:

1. Each member is compared with its pivots. This connects a near-duplicate cluster of any size with
   work linear in its size.
2. If a pivot's members still span several connected components, all cross-component pairs are compared
   in bounded tiles, so the choice of pivot causes no missed matches.

Both passes fetch a text only if its estimated similarity makes a match plausible.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    struct,
)

from starloom.llm.arrays import (
    as_bytes,
    as_lists,
    as_matrix,
    sorted_distinct,
    window_hashes,
)
from starloom.llm.components import connected_components, merge_roots, with_component
from starloom.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    band_values,
    estimate_jaccard,
    sketch,
)
from starloom.llm.narrow_joins import join_narrow
from starloom.llm.texts import nest_input_row, compute_text_metrics, row_key
from starloom.llm.tiles import (
    Pairs,
    assign_tiles,
    group_by_tile,
    pairs_in_tiles,
    shortlist,
)
from starloom.operators.lookups import HotKeys, join_lookup
from starloom.storage import ScratchSpace

# Prune pairs estimated this many standard deviations below the threshold. This misses about one true match in a million.
ESTIMATE_DEVIATIONS = 5.5
# When sizing blocks, a text is weighted by its shingle count, with this value as the minimum.
TYPICAL_SHINGLES = 512
SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityCriterion:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    The bands are sized for thresholds of 70 and above.
    """

    words: int = 5
    percent: int = 80

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes, ignoring ASCII case. A text with too few words forms one shingle."""
        words = text.lower().split()
        return sorted_distinct(
            window_hashes(words, min(self.words, max(len(words), 1)))
        )

    def holds(
        self,
        intersection_sizes: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            left_sizes + right_sizes - intersection_sizes
        )

    def may_hold(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair could meet the threshold, given its sketches and set sizes."""
        threshold = self.percent / 100
        min_estimate = (
            threshold
            - ESTIMATE_DEVIATIONS * math.sqrt(threshold * (1 - threshold) / BUCKETS)
            - 1 / BUCKETS
        )
        sizes_compatible = self.holds(
            np.minimum(left_sizes, right_sizes), left_sizes, right_sizes
        )
        return sizes_compatible & (
            estimate_jaccard(left, right, left_sizes, right_sizes) >= min_estimate
        )


def near_duplicate_texts(
    docs: DataFrame,
    likeness: SimilarityCriterion = SimilarityCriterion(),
    *,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing; it
    gets a null component and is kept. Long texts are not truncated. Rows that share an id are treated
    as one document: each is returned, and all of their matches count. Other columns are ignored, and
    empty input gives an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = _compute_sketches(docs, likeness, scratch)
        components = _find_duplicate_components(
            docs, sketches, likeness, block_size, scratch
        )
        labelled_docs = with_component(
            sketches.select("doc_id", "n_shingles"), "doc_id", components
        )
        return (
            ScratchSpace(docs.sparkSession)
            .keep(labelled_docs)
            .withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityCriterion = SimilarityCriterion(),
    *,
    block_size: int = 512,
) -> DataFrame:
    """Return the rows that ``near_duplicate_texts`` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one, provided the text has at least one word.
    """
    join_keys = ["doc_id", "node"]
    result_scratch = ScratchSpace(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = _compute_sketches(docs, likeness, scratch)
        components = _find_duplicate_components(
            docs, sketches, likeness, block_size, scratch
        )
        key_counts = scratch.keep(_filter_linkable(sketches).groupBy(join_keys).count())
        duplicates = with_component(key_counts, "doc_id", components).filter(
            "doc_id != component_id OR count > 1"
        )
        duplicate_keys = result_scratch.keep(
            duplicates.selectExpr(*join_keys, "doc_id = component_id AS stays_once")
        )
    rows = nest_input_row(docs, "doc_id", row_key().alias("node"))
    deduplicated = join_narrow(rows, duplicate_keys, join_keys, "left_anti").select(
        "row"
    )
    if not (repeated_keys := duplicate_keys.filter("stays_once")).isEmpty():
        deduplicated = deduplicated.union(
            join_narrow(rows, repeated_keys, join_keys)
            .dropDuplicates(join_keys)
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_sketches(
    docs: DataFrame, likeness: SimilarityCriterion, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's ``doc_id``, key (``node``), and its shingle set's size, 128-bit ``content`` hash and ``registers``."""

    def sketch_texts(texts: pa.Array) -> list[list]:
        shingle_sets = [likeness.shingles(text) for text in as_bytes(texts)]
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            [row.tobytes() for row in sketch(shingle_sets)],
        ]

    sketch_col = compute_text_metrics(
        col("text"), sketch_texts, "n_shingles long, content binary, registers binary"
    )
    rows = docs.select(
        col("doc_id").cast("long"), row_key().alias("node"), sketch_col.alias("set")
    )
    return scratch.keep(rows.select("doc_id", "node", "set.*"))


def _filter_linkable(sketches: DataFrame) -> DataFrame:
    return sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    likeness: SimilarityCriterion,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    linkable = _filter_linkable(sketches)
    first_doc = F.min(struct("doc_id", "node", "n_shingles", "registers")).alias(
        "first"
    )
    distinct_sets = linkable.groupBy("content").agg(
        first_doc, count("*").alias("copies")
    )
    distinct_sets = scratch.keep(distinct_sets.select("content", "copies", "first.*"))
    representatives = scratch.keep(
        distinct_sets.filter("copies > 1").selectExpr("content", "doc_id AS b")
    )
    exact_edges = join_lookup(
        linkable.selectExpr("content", "doc_id AS a"), representatives, ["content"]
    ).select("a", "b")

    members = _find_bucket_pivots(distinct_sets, scratch)
    candidates = _with_texts(distinct_sets, members, docs, scratch)
    pairs = members.filter("node != pivot")
    pivot_components = connected_components(
        _pivot_links(pairs, candidates, likeness, scratch), scratch
    )
    remaining_edges = _remaining_links(
        pairs, candidates, pivot_components, likeness, block_size, scratch
    )
    return connected_components(
        exact_edges.union(pivot_components).union(remaining_edges), scratch
    )


def _find_bucket_pivots(distinct_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` that shares a bucket, paired with the ``pivot`` of each such bucket."""

    @arrow_udf("array<long>")
    def compute_bucket_keys(registers: pa.Array) -> pa.Array:
        return as_lists(band_keys(as_matrix(registers, np.uint16)))

    members = distinct_sets.select(
        explode_outer(compute_bucket_keys("registers")).alias("bucket"), "node"
    )
    is_hot = HotKeys(members, ["bucket"]).salts(["bucket"]) > 1
    bucket_window = Window.partitionBy("bucket")
    node_bounds = {
        "pivot": F.min("node").over(bucket_window),
        "last": F.max("node").over(bucket_window),
    }
    regular_members = (
        members.filter(~is_hot).withColumns(node_bounds).filter("pivot < last")
    )
    # Hot buckets are too large for a window, but there are at most two of them per shuffle partition.
    hot_pivots = (
        members.filter(is_hot).groupBy("bucket").agg(F.min("node").alias("pivot"))
    )
    hot_members = members.join(broadcast(hot_pivots), "bucket")
    return scratch.keep(
        regular_members.select("node", "pivot")
        .union(hot_members.select("node", "pivot"))
        .distinct()
    )


def _with_texts(
    distinct_sets: DataFrame, members: DataFrame, docs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the shingle sets that share a bucket, joined to their ``text``. This is the only rescan of the corpus."""
    candidate_nodes = scratch.keep(members.select("node").distinct())
    texts = join_narrow(
        docs.select(row_key().alias("node"), "text"),
        candidate_nodes,
        ["node"],
        "left_semi",
    ).distinct()
    return scratch.keep(texts.join(distinct_sets.drop("content", "copies"), "node"))


def _pivot_links(
    pairs: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityCriterion,
    scratch: ScratchSpace,
) -> DataFrame:
    @arrow_udf("boolean")
    def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
        registers = (
            as_matrix(side.field("registers"), np.uint16) for side in (left, right)
        )
        sizes = (side.field("n_shingles").to_numpy() for side in (left, right))
        return pa.array(likeness.may_hold(*registers, *sizes))

    def join_pair_details(node_pairs: DataFrame, *columns: str) -> DataFrame:
        details = candidates.select("node", struct(*columns))
        hot_keys = HotKeys(node_pairs, ["node"], ["pivot"])
        with_node_details = join_lookup(
            node_pairs, details.toDF("node", "one"), ["node"], hot=hot_keys
        )
        return join_lookup(
            with_node_details, details.toDF("pivot", "other"), ["pivot"], hot=hot_keys
        )

    candidate_pairs = join_pair_details(pairs, "n_shingles", "registers").filter(
        is_candidate_pair("one", "other")
    )
    text_pairs = join_pair_details(
        scratch.keep(candidate_pairs.select("node", "pivot")), "doc_id", "text"
    )
    return text_pairs.select("one", "other").mapInArrow(
        partial(_verify_pairs, likeness=likeness), "a long, b long"
    )


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityCriterion
) -> Iterator[pa.RecordBatch]:
    def is_near_duplicate(*texts: pa.Scalar) -> bool:
        left, right = (
            likeness.shingles(text.as_buffer().to_pybytes()) for text in texts
        )
        return likeness.holds(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )

    for batch in batches:
        left, right = batch.columns
        is_match = list(map(is_near_duplicate, left.field("text"), right.field("text")))
        yield pa.record_batch(
            {"a": left.field("doc_id"), "b": right.field("doc_id")}
        ).filter(is_match)


def _remaining_links(
    pairs: DataFrame,
    candidates: DataFrame,
    pivot_components: DataFrame,
    likeness: SimilarityCriterion,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a spanning forest of the matches between a pivot's members not yet connected in ``pivot_components``."""
    labels = scratch.keep(
        with_component(candidates.drop("text"), "doc_id", pivot_components).drop(
            "doc_id"
        )
    )
    labelled = scratch.keep(
        join_lookup(pairs.withColumnRenamed("pivot", "bucket"), labels, ["node"])
    )
    multi_component_buckets = (
        labelled.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest"),
            count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    unresolved = scratch.keep(
        join_lookup(
            labelled, scratch.keep(multi_component_buckets.drop("parts")), ["bucket"]
        )
    )
    weight = greatest("n_shingles", lit(TYPICAL_SHINGLES))
    in_largest_component = expr("component_id = largest")
    tile_assignments = assign_tiles(
        unresolved, weight, block_size * TYPICAL_SHINGLES, scratch, in_largest_component
    ).drop("largest")
    tile_candidates = scratch.keep(
        shortlist(tile_assignments, partial(_find_candidate_pairs, likeness=likeness))
    )
    tiles = group_by_tile(
        join_lookup(
            tile_candidates, candidates.select("node", "doc_id", "text"), ["node"]
        )
    )
    return tiles.mapInArrow(partial(_verify_tiles, likeness=likeness), "a long, b long")


def _find_candidate_pairs(
    tiles: pa.RecordBatch, likeness: SimilarityCriterion
) -> Pairs:
    """Yield the cross-component pairs that share a band and could meet the similarity threshold."""
    members = tiles["members"].flatten()
    registers = as_matrix(members.field("registers"), np.uint16)
    sizes, components = (
        members.field(name).to_numpy() for name in ("n_shingles", "component_id")
    )
    bands = band_values(registers)
    for left, right in pairs_in_tiles(tiles):
        should_compare = (components[left] != components[right]) & (
            bands[left] == bands[right]
        ).any(axis=1)
        left = left[should_compare]
        right = right[should_compare]
        is_candidate = likeness.may_hold(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        yield left[is_candidate], right[is_candidate]


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityCriterion
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, root_ids = [], []
        for tile in batch["members"]:
            members = tile.values.sort(by="doc_id")
            shingle_sets = [
                likeness.shingles(text) for text in as_bytes(members.field("text"))
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            roots = np.arange(len(shingle_sets))
            merge_roots(
                roots,
                *np.nonzero(
                    likeness.holds(
                        _count_shared_shingles(shingle_sets), sizes[:, None], sizes
                    )
                ),
            )
            doc_ids.append(members.field("doc_id").to_numpy())
            root_ids.append(doc_ids[-1][roots])
        a = np.concatenate(doc_ids)
        b = np.concatenate(root_ids)
        yield pa.record_batch({"a": a, "b": b}).filter(a != b)


def _count_shared_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each pair of different sets, using an incidence matrix of shared shingles."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_indices = set_indices[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, SHINGLE_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(shingle_sets), min(SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
