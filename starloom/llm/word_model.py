"""An exact word unigram model with add-one smoothing, used as a baseline for other language models.

A text's tokens are its ASCII-lower-cased words plus an end-of-text token. The vocabulary grows with the
corpus, so it stays in a DataFrame. Only a bounded set of the most frequent words is sent to the tasks;
these cover most tokens and all skewed join keys. The remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from starloom.llm.arrays import lengths_to_offsets, segment_sums
from starloom.llm.texts import blocks_of_task, compute_text_metrics
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

MAX_COMMON_WORD_BYTES = 32


class WordModel(NamedTuple):
    """A ``vocabulary`` of ``word`` and ``count``. ``tokens`` and ``distinct_tokens`` include end tokens (``ends``)."""

    vocabulary: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int


def fit_word_model(train_df: DataFrame) -> WordModel:
    """Count the tokens of all texts. Null and empty texts contribute only an end-of-text token."""
    partial_counts = train_df.select("text").mapInArrow(
        _count_tokens, "word binary, count long"
    )
    token_counts = ScratchSpace(train_df.sparkSession).keep(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = token_counts.selectExpr(
        "zeroifnull(sum(IF(word IS NULL, count, 0)))",
        "zeroifnull(sum(count))",
        "count(*)",
    )
    return WordModel(token_counts.filter("word IS NOT NULL"), *totals.first())


def score_words(
    docs: DataFrame,
    model: WordModel,
    *extra_columns: Column,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and log10 probability ``base_score`` per row.

    ``extra_columns`` are computed in the same pass and appended. Null and empty texts have only an
    end-of-text token, and texts are never truncated. Rows are scored independently, even with
    duplicate or null ids. Other columns are ignored, and empty input gives an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession)
    end_count = model.ends
    is_common = _is_common(model.vocabulary, common_words)
    common = model.vocabulary.filter(is_common).toArrow().combine_chunks()
    schema = "tokens long, known long, logs double, rare array<binary>"
    common_metrics = compute_text_metrics(
        col("text"), lambda texts: _score_common_words(texts, common, end_count), schema
    )
    common_scores = docs.select(
        struct("doc_id", *extra_columns).alias("row"), common_metrics.alias("sums")
    ).select("row", "sums.*")
    common_scores = scratch.keep(
        common_scores.withColumn("place", monotonically_increasing_id())
    )

    rare_matches = join_lookup(
        common_scores.select("place", explode("rare").alias("word")),
        model.vocabulary.filter(~is_common),
        ["word"],
    )
    rare_scores = rare_matches.groupBy("place").agg(
        count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_logs")
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return common_scores.join(rare_scores, "place", "left").select(
        "row.doc_id",
        col("tokens").alias("n_tokens"),
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (col("logs") + zeroifnull("rare_logs") - col("tokens") * log_denominator).alias(
            "base_score"
        ),
        *(
            col("row")[name].alias(name)
            for name in common_scores.schema["row"].dataType.names[1:]
        ),
    )


def _is_common(vocabulary: DataFrame, max_words: int) -> Column:
    """Build a predicate matching at most ``max_words`` short, frequent words, using a log2 histogram of counts."""
    bit_length = length(F.bin("count"))
    is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
    histogram = dict(vocabulary.filter(is_short).groupBy(bit_length).count().collect())
    min_bit_length = next(
        cutoff
        for cutoff in range(65)
        if sum(size for bits, size in histogram.items() if bits >= cutoff) <= max_words
    )
    return is_short & (bit_length >= min_bit_length)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into a flat array of words and the offsets at which each text's words begin."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(split.value_lengths().to_numpy())
    ]
    return split.flatten().filter(is_word).cast(pa.binary()), offsets


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each block, with a null word representing the end-of-text token."""
    for texts in blocks_of_task(batches):
        yield pa.record_batch(
            _words(texts)[0].value_counts().flatten(), ["word", "count"]
        )
        yield pa.record_batch({"word": pa.nulls(1, pa.binary()), "count": [len(texts)]})


def _score_common_words(texts: pa.Array, common: pa.Table, end_count: int) -> list:
    words, offsets = _words(texts)
    indices = pc.index_in(words, common["word"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(common["count"].to_numpy() + 1), 0)[indices]
    rare_offsets = lengths_to_offsets(indices < 0)[offsets]
    known_counts = np.diff(offsets - rare_offsets) + (end_count > 0)
    rare_words = pa.ListArray.from_arrays(rare_offsets, words.filter(indices < 0))
    return [
        np.diff(offsets) + 1,
        known_counts,
        segment_sums(log_counts, offsets) + math.log10(end_count + 1),
        rare_words,
    ]
