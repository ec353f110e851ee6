"""Score texts by how well a context-mixing model of the corpus predicts them.

Texts are normalised to words separated by single spaces, with A-Z lowercased and an end marker appended.
The model's bit counts cover every training text and are stored in a sharded table that grows with the corpus.
Each shard trains a mixer on all of its n-grams, including start and end markers, and the mixers are averaged.
The costs of a fixed number of the most frequent n-grams are shipped to the tasks; every other n-gram is
routed to its shard. The model is frozen during scoring, so a text's score depends neither on the texts
scored before it nor on how they are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from starloom.llm import gram_shards
from starloom.llm.arrays import (
    CompressedArray,
    lengths_to_offsets,
    compress_columns,
    batch_slices,
    segment_sums,
    sum_by_key,
    decompress_columns,
)
from starloom.llm.bit_mixer import LONG_ORDERS, SHORT_ORDERS, BitMixer, Predictors
from starloom.llm.count_tables import collect_count_table
from starloom.llm.texts import compute_text_metrics
from starloom.storage import ScratchSpace

GRAMS_PER_UPDATE = 512
# Corpus size that fits one shard. Distinct contexts, and so the shard count, grow roughly with the square root of corpus size.
FIRST_SHARD_BYTES = 1 << 18
# Costs are fixed-point integers in these units, so their sums do not depend on summation order.
UNITS_PER_BIT = 1 << 16


class ContextMixer(NamedTuple):
    """A fitted context-mixing model.

    ``tables`` holds the long-context ``counts`` by ``shard``, and ``short`` holds the short-context counts.
    ``common_grams`` is sorted.
    """

    tables: DataFrame
    shards: int
    short: CompressedArray
    mixer: BitMixer
    common_grams: CompressedArray
    common_costs: CompressedArray


def fit_context_mixer(
    training_docs: DataFrame,
    *,
    shards: int | None = None,
    table_bits: int = 22,
    common_grams: int = 1 << 21,
) -> ContextMixer:
    """Compute bit counts over all texts, then train the mixer online on the same texts.

    Each shard has ``2**table_bits`` slots. By default, ``shards`` is derived from the corpus size.
    Null texts are treated as empty. With no training texts, every bit is predicted with probability 0.5.
    """
    texts = training_docs.select("doc_id", "text")
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    shards = shards or math.ceil(math.sqrt(corpus_bytes / FIRST_SHARD_BYTES))
    tables = ScratchSpace(texts.sparkSession).keep(
        gram_shards.count_shards(texts, shards, table_bits, common_grams)
    )
    short_counts = CompressedArray(
        gram_shards.build_short_predictors(tables, table_bits).counts
    )

    mixer = BitMixer()
    mixer.adopt(
        collect_count_table(
            tables.select("counts", "tally"),
            partial(_train_shard_mixers, short=short_counts),
            len(mixer.votes()),
        )
    )

    score_common = partial(_score_common_ngrams, short=short_counts, mixer=mixer)
    scored_pairs = (
        tables.select("counts", "common")
        .mapInArrow(score_common, "pairs binary")
        .toArrow()["pairs"]
    )
    ngrams, costs = map(
        CompressedArray, gram_shards.added(*map(gram_shards.pairs_of, scored_pairs))
    )
    return ContextMixer(
        tables.select("shard", "counts"), shards, short_counts, mixer, ngrams, costs
    )


def score_texts(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Return each row's ``doc_id``, log10 probability ``score`` and ``bits_per_byte``, including the end marker.

    A null or empty text is scored as just the end marker, and long texts are not truncated. Rows are scored
    independently, regardless of id. Other columns are ignored, and empty input gives an empty result.
    """
    sum_common = partial(
        _sum_common_costs,
        common_grams=model.common_grams,
        common_costs=model.common_costs,
    )
    sums = compute_text_metrics(
        col("text"), sum_common, "bytes long, cost long, rare array<long>"
    )
    rows = docs.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
    rows = ScratchSpace(docs.sparkSession).keep(
        rows.withColumn("place", monotonically_increasing_id())
    )
    bits = (col("cost") + zeroifnull("rare_cost")) / UNITS_PER_BIT
    return rows.join(_compute_rare_costs(rows, model), "place", "left").select(
        "doc_id",
        (-bits * math.log10(2)).alias("score"),
        (bits / col("bytes")).alias("bits_per_byte"),
    )


def _train_shard_mixers(
    batches: Iterable[pa.RecordBatch], votes: np.ndarray, short: CompressedArray
) -> None:
    """Train a new mixer on each shard's n-grams and accumulate the results into ``votes`` in place."""
    for batch in batches:
        for counts, ngram_counts in zip(batch["counts"], batch["tally"]):
            mixer, predictors = BitMixer(), (
                Predictors(SHORT_ORDERS, short.values),
                _load_long_predictors(counts),
            )
            for ngrams, sample_weights in _iter_training_batches(
                *gram_shards.pairs_of(ngram_counts)
            ):
                # Leave-one-out evidence estimates how reliable each predictor is on unseen text.
                evidence = np.concatenate(
                    [
                        predictor.evidence(ngrams, leave_out=True)
                        for predictor in predictors
                    ]
                )
                mixer.learn(ngrams, evidence, sample_weights)
            votes += mixer.votes()


def _iter_training_batches(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield deterministically shuffled n-gram batches, with sample weights that sum in proportion to ``counts``.

    An n-gram with an above-average count is split into several samples so that it cannot dominate one update.
    """
    if not len(ngrams):
        return
    weights = counts / counts.mean()
    repeats = np.ceil(weights).astype(np.intp)
    order = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(ngrams)), repeats)
    )
    for start in range(0, len(order), GRAMS_PER_UPDATE):
        indices = order[start : start + GRAMS_PER_UPDATE]
        yield ngrams[indices], weights[indices] / repeats[indices]


def _load_long_predictors(counts: pa.Scalar) -> Predictors:
    return Predictors(LONG_ORDERS, decompress_columns(counts.as_py(), np.float32)[0])


def _compute_bit_costs(
    ngrams: np.ndarray,
    short: CompressedArray,
    long_predictors: Predictors,
    mixer: BitMixer,
) -> np.ndarray:
    bits = mixer.code_lengths(
        ngrams, Predictors(SHORT_ORDERS, short.values), long_predictors
    )
    return np.rint(bits * UNITS_PER_BIT).astype(np.uint64)


def _score_common_ngrams(
    batches: Iterable[pa.RecordBatch], short: CompressedArray, mixer: BitMixer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for counts, common in zip(batch["counts"], batch["common"]):
            ngrams = decompress_columns(common.as_py(), np.uint64)[0]
            costs = _compute_bit_costs(
                ngrams, short, _load_long_predictors(counts), mixer
            )
            yield pa.record_batch({"pairs": [compress_columns(ngrams, costs)]})


def _sum_common_costs(
    texts: pa.Array, common_grams: CompressedArray, common_costs: CompressedArray
) -> list:
    """Return each text's n-gram count, the total cost of its common n-grams, and a list of its rare n-grams."""
    lookup_keys = common_grams.values
    lookup_costs = common_costs.values.view(np.int64)
    ngrams, offsets = gram_shards.extract_text_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    costs = np.full(len(distinct), -1, np.int32)
    if len(lookup_keys):
        indices = np.minimum(
            lookup_keys.searchsorted(distinct[order]), len(lookup_keys) - 1
        )
        costs[order] = np.where(
            lookup_keys[indices] == distinct[order], lookup_costs[indices], -1
        )
    costs = pa.array(costs).take(encoded.indices).to_numpy()
    rare_indices = np.flatnonzero(costs < 0)
    rare_lists = pa.ListArray.from_arrays(
        rare_indices.searchsorted(offsets), ngrams[rare_indices].view(np.int64)
    )
    return [
        np.diff(offsets),
        segment_sums(np.maximum(costs, 0, dtype=np.int64), offsets),
        rare_lists,
    ]


def _compute_rare_costs(rows: DataFrame, model: ContextMixer) -> DataFrame:
    """Return the ``rare_cost`` for each row id (``place``).

    Rows are grouped into bounded chunks, identified by ``origin``, and each chunk queries each shard once.
    """
    build_requests = partial(_build_shard_requests, shards=model.shards)
    score_requests = partial(
        _score_shard_requests, short=model.short, mixer=model.mixer
    )
    requests = rows.select("place", "rare").mapInArrow(
        build_requests, "shard int, pairs binary, origin long"
    )
    return (
        requests.unionByName(
            model.tables.withColumn("shard", col("shard").cast("int")),
            allowMissingColumns=True,
        )
        .repartitionById(model.shards, "shard")
        .sortWithinPartitions(isnull("counts"))
        .mapInArrow(score_requests, "origin long, pairs binary")
        .groupBy("origin")
        .applyInArrow(_sum_shard_responses, "place long, rare_cost long")
    )


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_ids = batch["place"].to_numpy()
        sizes = batch["rare"].value_lengths().to_numpy()
        for chunk in batch_slices(sizes, gram_shards.PAIR_BATCH_SIZE):
            ngrams = batch["rare"][chunk].flatten().to_numpy().view(np.uint64)
            requests = gram_shards.partition_by_shard(
                ngrams, np.repeat(row_ids[chunk], sizes[chunk]), shards
            )
            yield requests.append_column(
                "origin", pa.array(np.full(len(requests), row_ids[chunk.start]))
            )


def _score_shard_requests(
    batches: Iterable[pa.RecordBatch], short: CompressedArray, mixer: BitMixer
) -> Iterator[pa.RecordBatch]:
    """Sum n-gram costs by row id for each request to one shard. The shard's counts row, if any, must come first."""
    long_predictors = Predictors(LONG_ORDERS, np.zeros(len(short.values), np.float32))
    rows = (
        row
        for batch in batches
        for row in zip(batch["counts"], batch["origin"], batch["pairs"])
    )
    for has_counts, group in groupby(rows, lambda row: row[0].is_valid):
        if has_counts:
            long_predictors = _load_long_predictors(next(group)[0])
            continue
        for request_batch in gram_shards.batch_pairs(
            (origin, gram_shards.pairs_of(pairs)) for _, origin, pairs in group
        ):
            origins, requests = zip(*request_batch)
            distinct, inverse = np.unique(
                np.concatenate([ngrams for ngrams, _ in requests]), return_inverse=True
            )
            costs = _compute_bit_costs(distinct, short, long_predictors, mixer)[inverse]
            costs = np.split(
                costs, lengths_to_offsets([len(ngrams) for ngrams, _ in requests])[1:-1]
            )
            responses = [
                compress_columns(*sum_by_key(row_ids, request_costs))
                for (_, row_ids), request_costs in zip(requests, costs)
            ]
            yield pa.record_batch({"origin": list(origins), "pairs": responses})


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    row_ids, costs = gram_shards.added(
        *map(gram_shards.pairs_of, answers["pairs"])
    ).view(np.int64)
    return pa.table({"place": row_ids, "rare_cost": costs})
