"""Entity resolution for country names, so that one country's facts are not split across dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct, trim

from starloom.functions.text import normalise_and_lowercase
from starloom.operators.joins import join_null_safe, allow_skew_join, union_all
from starloom.operators.name_matching import MATCH_ATTRIBUTES, standardize_names
from starloom.schemas import HEALTH_STATS, STORED_COUNTRY
from starloom.sources.inputs import read_table
from starloom.storage import ScratchSpace


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings that differ only in case, leading/trailing spaces or Unicode form to the most frequent one."""
    spellings_df = (
        read_table(spark, data_dir, HEALTH_STATS)
        .filter("country IS NOT NULL")
        .groupBy("country")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalise_and_lowercase(trim("country"), "NFC"))
    )
    most_frequent_spelling = min_by("country", struct(-col("row_count"), "country"))
    standard_names_df = spellings_df.groupBy("folded").agg(
        most_frequent_spelling.alias("standard_name"), count("*").alias("spellings")
    )
    return join_null_safe(
        spellings_df, allow_skew_join(standard_names_df), ["folded"]
    ).drop("folded")


def match_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt, abbreviated and renamed countries across the incoming data and the stored dimension.

    Returns each name with its number of ``reports``, its ``standard_name``, the ``evidence`` for the
    match and the stored ``country_id`` that all names of its country should use.
    """
    incoming_df = read_table(spark, data_dir, HEALTH_STATS).select(
        "country", *MATCH_ATTRIBUTES, lit(1).alias("reports")
    )
    stored_df = read_table(spark, data_dir, STORED_COUNTRY).select(
        col("country_name").alias("country"),
        *MATCH_ATTRIBUTES,
        lit(0).alias("reports"),
        "country_id",
    )
    return standardize_names(union_all([incoming_df, stored_df]), ScratchSpace(spark))
