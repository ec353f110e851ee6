"""Toxicity scoring with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and bigrams" (2012). Features are log-scaled counts of hashed
n-grams without length normalisation, so an insult weighs as much in a long text as in a short one.
The ratios are computed over all labelled texts. N-grams without a statistically significant ratio are
dropped, so the thousands of harmless ones in a long text add no noise. The rest are used as features.

Exact duplicates are removed and near-duplicates share the weight of one text, so a heavily
duplicated text neither inflates the significance of its n-grams nor dominates the fit.

Dense arrays covering every hash slot exist only inside tasks. The driver collects the significant
slots and a compressed sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, median

from starloom.llm.arrays import (
    GOLDEN_RATIO_64,
    as_bytes,
    lengths_to_offsets,
    compress_columns,
    sorted_distinct,
    decompress_columns,
)
from starloom.llm.count_tables import count_chunks
from starloom.llm.minhash_dedup import SimilarityCriterion
from starloom.llm.narrow_joins import join_narrow
from starloom.llm.samples import uniform
from starloom.llm.sparse_logistic import SparseRows, fit_logistic, sigmoid
from starloom.llm.texts import compute_text_metrics, row_key, text_blocks
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

NGRAM_LENGTHS = range(4, 9)
SLOT_BITS = 22
NUM_SLOTS = 1 << SLOT_BITS
MAX_CHARS_PER_CHUNK = 1 << 18
# G-test critical value: an n-gram independent of the label exceeds it with probability 1e-4.
MIN_G_STATISTIC = 15.1
MIN_RATIO = 1.0
# Number of smallest shingle hashes kept per text (bottom-k MinHash) to detect near-duplicates.
SIGNATURE_SIZE = 31
# Fixed-point scale for text weights. Integer sums do not depend on the order of addition.
UNITS_PER_TEXT = 1 << 24
_TINY = 1e-9
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class ToxicityModel(NamedTuple):
    """The sorted hash ``slots`` of significant n-grams and their ``weights``, scaled by the log-count ratios."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def labelled_texts(
    docs: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct labelled ``text`` with its smallest ``doc_id`` and its ``toxic`` label.

    Null labels are ignored. Conflicting labels for the same id or text resolve to toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = scratch.keep(
        valid_labels.groupBy("doc_id").agg(expr("max(int(toxic) > 0) AS toxic"))
    )
    labelled = join_narrow(docs.select("doc_id", "text"), valid_labels, ["doc_id"])
    deduplicated = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return scratch.keep(deduplicated.select("doc_id", "text", "toxic"))


def fit_toxicity_model(
    examples: DataFrame,
    *,
    sample_rows: int = 100_000,
    sample_entries: int = 2_000_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a model on ``labelled_texts`` output, using all rows for the ratios and a sample for the linear weights.

    The sample has at most ``sample_rows`` rows, and fewer if their total number of non-zero features
    would exceed ``sample_entries``. If there are no toxic examples, every text scores about 0.
    """
    with ScratchSpace(examples.sparkSession) as scratch:
        examples = _with_weight(examples, scratch)
        chunks = scratch.keep(
            count_chunks(
                examples.select("text", "toxic", "weight"),
                _count_ngrams,
                2 * (NUM_SLOTS + 1),
            )
        )
        is_total = col("start") == 2 * NUM_SLOTS
        total_chunks = chunks.filter(is_total).collect()
        label_totals = (
            _counts_per_label(total_chunks[0].cells)
            if total_chunks
            else np.zeros((2, 1))
        )
        slots, counts = _select_significant_slots(
            chunks.filter(~is_total), label_totals
        )
        ratios = _log_count_ratios(counts, label_totals)
        if not label_totals[1, 0]:
            return ToxicityModel(slots, ratios, -20.0)

        fraction = min(
            sample_rows / label_totals.sum(), sample_entries / max(counts.sum(), 1)
        )
        rows, labels, row_weights = _training_rows(
            examples, slots, float(fraction), sample_rows
        )
    weights, bias = fit_logistic(rows, ratios, labels, penalty, row_weights)
    return ToxicityModel(slots, weights * ratios, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts are scored by the bias alone."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            sigmoid(_feature_rows(texts, model.slots).dot(model.weights) + model.bias)
        ]

    return compute_text_metrics(text, score_batch, "score double")["score"]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score reaches the threshold, else 0).

    Texts are never truncated. Rows are scored independently, even with duplicate or null ids. Other
    columns are ignored, and empty input gives an empty result.
    """
    scored = docs.select("doc_id", toxicity(col("text"), model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(toxicity(col("text"), model) < threshold)


def _with_weight(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``weight``: the inverse of the median document frequency of a text's signature hashes within its label.

    A mostly unique text has weight 1, however common its remaining passages are.
    """

    def compute_signatures(texts: pa.Array) -> list[list]:
        return [
            [
                SimilarityCriterion().shingles(text)[:SIGNATURE_SIZE].astype(np.int64)
                for text in as_bytes(texts)
            ]
        ]

    signature = compute_text_metrics(
        col("text"), compute_signatures, "marks array<long>"
    )["marks"]
    join_keys = ["toxic", "mark"]
    hashes = scratch.keep(
        examples.select(
            row_key().alias("row_key"), "toxic", explode_outer(signature).alias("mark")
        )
    )
    shared_hashes = scratch.keep(hashes.groupBy(join_keys).count().filter("count > 1"))
    doc_frequencies = join_lookup(hashes, shared_hashes, join_keys, "left").fillna(
        {"count": 1}
    )
    duplicate_weights = (
        doc_frequencies.groupBy("row_key")
        .agg((1 / median("count")).alias("weight"))
        .filter("weight < 1")
    )
    keyed_examples = examples.select(
        "doc_id", "text", "toxic", row_key().alias("row_key")
    )
    return join_narrow(
        keyed_examples, scratch.keep(duplicate_weights), ["row_key"], "left"
    ).fillna({"weight": 1.0})


def _hash_ngrams(text: bytes) -> Iterable[np.ndarray]:
    """Yield the n-gram hash slots of the lower-cased, space-padded text in chunks of bounded size."""
    normalised = (
        f" {text.translate(_WHITESPACE_TO_SPACE).decode(errors='replace').lower()} "
    )
    for start in range(0, len(normalised), MAX_CHARS_PER_CHUNK):
        chunk = normalised[start : start + MAX_CHARS_PER_CHUNK + NGRAM_LENGTHS[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = [code_points * GOLDEN_RATIO_64]
        for length in range(1, NGRAM_LENGTHS[-1]):
            hashes.append((hashes[-1][:-1] + code_points[length:]) * GOLDEN_RATIO_64)
        yield (
            np.concatenate(hashes[NGRAM_LENGTHS[0] - 1 :]) >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch], table: np.ndarray) -> None:
    """Accumulate each slot's weighted document frequency per label, plus each label's total in an extra cell.

    A slot's two label counts are adjacent so that they end up in the same chunk.
    """
    for batch in batches:
        for label, counts in enumerate(table.reshape(-1, 2).T):
            label_batch = batch.filter(
                batch["toxic"].to_numpy(zero_copy_only=False) == label
            )
            texts = (
                text
                for block in text_blocks(label_batch["text"])
                for text in as_bytes(block)
            )
            for text, scaled_weight in zip(
                texts,
                np.ceil(label_batch["weight"].to_numpy() * UNITS_PER_TEXT).astype(
                    np.int64
                ),
            ):
                counts[NUM_SLOTS] += scaled_weight
                slot_chunks = [
                    sorted_distinct(slots.astype(np.int32))
                    for slots in _hash_ngrams(text)
                ]
                # NumPy fancy indexing increments a repeated index only once.
                counts[np.concatenate(slot_chunks)] += scaled_weight


def _counts_per_label(cells: bytes) -> np.ndarray:
    """Decode a count table chunk into weighted document counts, with one row per label."""
    return (
        decompress_columns(cells, np.int64)
        .reshape(-1, 2)
        .T.astype(np.float32, order="C")
        / UNITS_PER_TEXT
    )


def _select_significant_slots(
    chunks: DataFrame, label_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted slots that meet the G-test and log-count ratio thresholds, with their counts.

    Both the counts and ``label_totals``, the weighted number of texts, have one row per label.
    """

    def filter_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                counts = _counts_per_label(cells.as_py())
                significant = np.flatnonzero(
                    _g_statistics(counts, label_totals) >= MIN_G_STATISTIC
                ).astype(np.int32)
                selected = significant[
                    np.abs(_log_count_ratios(counts[:, significant], label_totals))
                    >= MIN_RATIO
                ]
                clean, toxic = counts[:, selected]
                yield pa.record_batch(
                    {"slot": start // 2 + selected, "clean": clean, "toxic": toxic}
                )

    slot_table = (
        chunks.mapInArrow(filter_slots, "slot int, clean float, toxic float")
        .toArrow()
        .sort_by("slot")
    )
    slots, *counts = (column.to_numpy() for column in slot_table.columns)
    return slots, np.column_stack(counts).T


def _log_count_ratios(counts: np.ndarray, label_totals: np.ndarray) -> np.ndarray:
    """Compute each slot's toxic-to-clean log-count ratio."""
    label_totals = label_totals.astype(np.float64) + _TINY
    # Smooth with one pseudocount, split in proportion to class size to avoid biasing the ratio.
    clean, toxic = counts / label_totals + 1 / label_totals.sum()
    return np.log(toxic / clean)


def _g_statistics(counts: np.ndarray, label_totals: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic for independence between each slot's presence and the label."""
    label_totals = label_totals.astype(np.float64) + _TINY
    observed = np.stack([counts, np.maximum(label_totals - counts, 0)]) + _TINY
    expected = observed.sum(axis=1, keepdims=True) * label_totals / label_totals.sum()
    return 2 * np.sum(observed * np.log(observed / expected), axis=(0, 1)).astype(
        np.float32
    )


def _feature_counts(
    texts: pa.Array, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices (positions in ``slots``) and their occurrence counts."""
    slot_to_feature = np.full(NUM_SLOTS, -1, np.min_scalar_type(-1 - len(slots)))
    slot_to_feature[slots] = np.arange(len(slots))
    for text in as_bytes(texts):
        matched = [
            indices[indices >= 0]
            for indices in map(slot_to_feature.take, _hash_ngrams(text))
        ]
        yield np.unique(np.concatenate(matched, dtype=np.int32), return_counts=True)


def _feature_values(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _feature_rows(texts: pa.Array, slots: np.ndarray) -> SparseRows:
    indices, counts = zip(*_feature_counts(texts, slots))
    offsets = lengths_to_offsets(list(map(len, indices)))
    return SparseRows(
        np.concatenate(indices), _feature_values(np.concatenate(counts)), offsets
    )


def _training_rows(
    examples: DataFrame, slots: np.ndarray, fraction: float, max_rows: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return features, labels and training weights for a weighted ``fraction`` of examples, up to ``max_rows``."""

    def compress_features(texts: pa.Array) -> list[list]:
        feature_counts = [
            np.array(pair, np.int32) for pair in _feature_counts(texts, slots)
        ]
        return [
            [pair.shape[1] for pair in feature_counts],
            [compress_columns(*pair) for pair in feature_counts],
        ]

    sampled = examples.withColumn(
        "draw", uniform("doc_id", "text") / col("weight")
    ).filter(col("draw") < fraction)
    with_features = sampled.withColumn(
        "row",
        compute_text_metrics(
            col("text"), compress_features, "size int, entries binary"
        ),
    )
    with ScratchSpace(examples.sparkSession) as scratch:
        materialised = scratch.keep(
            with_features.select("draw", "toxic", "weight", "row.*")
        )
        sample = (
            materialised.orderBy("draw")
            .limit(max_rows)
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
    offsets = lengths_to_offsets(sample["size"].to_numpy())
    rows = SparseRows(np.empty(offsets[-1], np.int32), np.empty(offsets[-1]), offsets)
    for start, end, entries in zip(offsets, offsets[1:], sample["entries"]):
        indices, counts = decompress_columns(entries.as_py(), np.int32, 2)
        rows.features[start:end], rows.values[start:end] = indices, _feature_values(
            counts
        )
    # Upweight sampled near-duplicates to compensate for their lower sampling probability.
    return (
        rows,
        sample["toxic"].to_numpy(),
        np.maximum(sample["weight"].to_numpy(), min(1 / fraction, 1)),
    )
