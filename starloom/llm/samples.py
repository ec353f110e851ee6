"""Bounded-size samples for model training. Sampling is hash-based, so it is deterministic across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode_outer,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
    zeroifnull,
)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, sample_key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows``, taking those with the smallest uniform ``sample_key``."""
    return (
        df.filter(sample_key * total_rows < 1.1 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def passage_count(passage_bytes: int) -> Column:
    """Return the number of passages of up to ``passage_bytes`` bytes that ``text`` splits into."""
    return ceil(zeroifnull(octet_length("text")) / passage_bytes).cast("int")


def sample_passages(
    docs: DataFrame, passage_bytes: int, fraction: Column, max_passages: int
) -> DataFrame:
    """Split full texts into passages of ``passage_bytes`` bytes and sample each with probability ``fraction``.

    Returns up to ``max_passages`` rows in random order, with the columns of ``docs`` and ``passage``
    in place of ``text``.
    """
    sample_key = uniform("seed", "place") / col("share")
    indices = sequence(lit(0), passage_count(passage_bytes) - 1)
    sampled_indices = F.filter(
        indices, lambda index: uniform("seed", index) < col("share")
    )
    return (
        docs.filter(col("text") != "")
        .withColumns(
            {
                "seed": xxhash64("doc_id", "text"),
                "share": fraction,
                "text": col("text").cast("binary"),
            }
        )
        .withColumn("place", explode_outer(sampled_indices))
        .filter("place IS NOT NULL")
        .withColumn(
            "passage",
            substring("text", col("place") * passage_bytes + 1, passage_bytes),
        )
        .drop("text")
        .orderBy(sample_key, "passage")
        .limit(max_passages)
        .drop("seed", "share", "place")
    )
