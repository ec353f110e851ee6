"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, so a task can run batched inference regardless of text
length. The network classifies every byte, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, when

from starloom.llm.arrays import as_bytes, lengths_to_offsets, segment_sums
from starloom.llm.gru import PAD, Network, position_probabilities, train
from starloom.llm.samples import passage_count, sample_passages
from starloom.llm.texts import compute_text_metrics
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

UNDETERMINED = "und"
WINDOW_BYTES = 64
# Scaled down when there are more than four languages, to bound the memory used by the probabilities.
WINDOW_BATCH_SIZE = 1024


class LanguageModel(NamedTuple):
    """A language classifier. ``network`` is None if there was no training data."""

    languages: Sequence[str]
    network: Network | None


def fit_language_model(
    docs: DataFrame,
    *,
    sample_windows: int = 32_768,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``sample_windows`` windows, sampled evenly by language from full texts.

    Rows with a null ``lang``, or a null or empty ``text``, are ignored.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        "lang IS NOT NULL AND text != ''"
    )
    counts = labelled.groupBy("lang").agg(
        F.sum(passage_count(WINDOW_BYTES)).alias("windows")
    )
    counts = ScratchSpace(docs.sparkSession).keep(counts)
    fraction = sample_windows / max(counts.count(), 1) / col("windows")
    sample = sample_passages(
        join_lookup(labelled, counts, ["lang"]), WINDOW_BYTES, fraction, sample_windows
    ).toArrow()
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(as_bytes(sample["passage"]))
    return LanguageModel(languages.tolist(), train(windows, labels, hidden_size, steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, its most likely language ``lang_pred``, and the mean probability as ``score``.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if the
    model is untrained. Ties are broken by language name. Texts are never truncated.
    Each row is scored independently of its id. Other columns are ignored, and empty input gives
    an empty result.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.network is not None:
        pooled = compute_text_metrics(
            col("text"),
            lambda texts: _predict_languages(texts, model),
            "lang_pred string, score double",
        )
        prediction = when(col("text").rlike(r"\p{L}"), pooled).otherwise(prediction)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per single-language span: ``doc_id``, byte offsets ``start`` and ``end``, and ``lang_pred``."""
    if model.network is None:
        raise ValueError("The model has learned no language.")
    schema = "spans array<struct<start: long, end: long, lang_pred: string>>"
    predictions = compute_text_metrics(
        col("text"), lambda texts: [_predict_spans(texts, model)], schema
    )
    return docs.select("doc_id", inline(predictions["spans"]))


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded windows, one per row, and each text's starting row offset."""
    padded = b"".join(
        text + bytes([PAD]) * (-len(text) % WINDOW_BYTES) for text in texts
    )
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    return np.frombuffer(padded, np.uint8).reshape(
        -1, WINDOW_BYTES
    ), lengths_to_offsets(window_counts)


def _predict_windows(
    windows: np.ndarray, network: Network
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(4 * WINDOW_BATCH_SIZE // max(len(network.bias), 4), 1)
    for start in range(0, len(windows), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, position_probabilities(network, windows[rows])


def _predict_languages(block: pa.Array, model: LanguageModel) -> list:
    windows, offsets = _split_into_windows(as_bytes(block))
    totals = np.zeros((len(windows), len(model.languages)))
    for rows, probabilities in _predict_windows(windows, model.network):
        totals[rows] = np.einsum(
            "pcw,pw->wc",
            probabilities,
            np.ascontiguousarray(windows[rows].T != PAD, np.float32),
        )
    totals = segment_sums(totals, offsets)
    predictions = [model.languages[index] for index in totals.argmax(axis=1)]
    return [predictions, totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)]


def _predict_spans(
    block: pa.Array, model: LanguageModel
) -> list[list[tuple[int, int, str]]]:
    texts = as_bytes(block)
    windows, offsets = _split_into_windows(texts)
    labels = np.zeros(windows.shape, np.int32)
    for rows, probabilities in _predict_windows(windows, model.network):
        labels[rows] = probabilities.argmax(axis=1).T
    spans = []
    for text, byte_offset in zip(texts, offsets * WINDOW_BYTES):
        text_labels = labels.ravel()[byte_offset : byte_offset + len(text)]
        bounds = np.flatnonzero(np.diff(text_labels, prepend=-1, append=-1)).tolist()
        spans.append(
            [
                (start, end, model.languages[text_labels[start]])
                for start, end in zip(bounds, bounds[1:])
            ]
        )
    return spans
