"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.samples import uniform
from starloom.llm.texts import nest_input_row
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

# Counts further from the mean than this value times (standard deviation + 1) are less likely than any single hash value.
POISSON_TAIL_DEVIATIONS = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, and shuffle the documents.

    Shares are proportional to ``weights``; unlisted sources get zero weight. Without weights, shares are
    proportional to each source's size raised to ``exponent``, which upweights small sources. ``size`` gives
    each document's size (1 if omitted, null or less than 1), and the expected size of the result is
    ``epochs`` times that of the input.

    A document's number of copies is Poisson distributed, with its source's repetition rate as the mean. It is
    derived from a hash of ``seed`` and ``doc_id``, so it is deterministic across runs and task retries. The
    result has the input columns, plus ``copy`` (zero-based) and the random ``shuffle_key`` by which rows
    are partitioned and sorted; these two replace any input columns with the same names.

    A null source is treated as a separate source. A row with a null id is sampled by its text, and rows
    with the same id get the same draw. Null, empty and long texts pass through unchanged. Empty input
    gives an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession)
    rates = repetition_rates(
        docs, weights, exponent, epochs, lit(1) if size is None else size, scratch
    )
    doc_hash = xxhash64(
        lit(seed), "source", "doc_id", when(isnull("doc_id"), col("text"))
    )
    rows = nest_input_row(
        docs, "source", doc_hash.alias("identity"), uniform(doc_hash).alias("draw")
    )
    n_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability < col("draw"))
    )
    mixed = (
        join_lookup(
            rows, scratch.keep(_poisson_tables(rates)), ["source"], null_safe=True
        )
        .withColumn("copies", n_copies)
        .filter("copies > 0")
        .select(
            "row",
            "identity",
            explode(sequence(lit(0), col("copies") - 1)).alias("copy"),
        )
        .select("row", "copy", xxhash64("identity", "copy").alias("shuffle_key"))
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )
    input_columns = (
        col("row")[name].alias(name)
        for name in docs.drop("copy", "shuffle_key").columns
    )
    return mixed.select(*input_columns, "copy", "shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None,
    exponent: float,
    epochs: float,
    size: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``source`` with the mean number of copies, ``rate``, needed to reach its target share."""
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    weight = F.pow("size", exponent)
    if weights is not None:
        entries = chain.from_iterable(
            (lit(source), lit(float(value))) for source, value in weights.items()
        )
        weight = zeroifnull(
            try_element_at(create_map(*entries).cast("map<string, double>"), "source")
        )
    sizes = docs.groupBy("source").agg(F.sum(greatest(size, lit(1))).alias("size"))
    sources = scratch.keep(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return sources.select("source", (col("weight") * scale / col("size")).alias("rate"))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF (``cumulative``), starting at its minimum plausible copy count (``fewest``).

    Each probability mass is rate / k times the previous one. Summing the logarithms of these ratios around
    the mean and normalising avoids exp(-rate), which underflows for large rates.
    """
    rate, k = col("rate"), col("k")
    half_width = POISSON_TAIL_DEVIATIONS * (sqrt(rate) + 1)
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("k")
    return (
        rates.filter(rate > 0)
        .withColumn(
            "k",
            explode(
                sequence(
                    greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
                )
            ),
        )
        .withColumn(
            "mass",
            exp(
                F.sum(when(k > 0, log(rate / k)).otherwise(0.0)).over(cumulative_window)
            ),
        )
        .withColumn(
            "probability",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("k").alias("fewest"),
            sort_array(collect_list("probability")).alias("cumulative"),
        )
    )
