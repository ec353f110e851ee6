"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns only the five ``documents`` columns. See each operator for how
it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from starloom.llm.line_dedup import dedup_lines
from starloom.llm.minhash_dedup import drop_near_duplicates
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.queries import PACKING_TOKENIZER, read, tokenizer_path, toxicity_model
from starloom.llm.toxicity import drop_toxic
from starloom.storage import ScratchSpace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document. Documents that lose every line remain, with empty text."""
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return (
        dedup_lines(docs.select(DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Upsampled rows keep their id."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), size=col("n_chars")).select(
        DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its pieces, with their token ``ids``, into sequences of at most 1,024 tokens."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to shared storage as Parquet."""
    docs = read(spark, sf_dir)
    scratch = ScratchSpace(spark)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        # Delete each stage's input as soon as its output is written.
        with scratch:
            scratch = ScratchSpace(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
