"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from starloom.llm.embedding_dedup import near_duplicate_vectors
from starloom.llm.language_id import fit_language_model, identify_languages
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.lm_scoring import fit_context_mixer, score_texts
from starloom.llm.minhash_dedup import SimilarityCriterion, near_duplicate_texts
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.quality import apply_cascade, plan_cascade
from starloom.llm.texts import row_key
from starloom.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    read_piece_probabilities,
)
from starloom.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    labelled_texts,
    score_toxicity,
)
from starloom.llm.word_model import fit_word_model, score_words
from starloom.operators.lookups import HotKeys, join_lookup
from starloom.storage import ScratchSpace

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# Documents are assigned to folds by a checksum of their id. This fold is excluded from training.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out(n_folds: int) -> Column:
    """Flag rows in the held-out fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens in its most probable segmentation."""
    vocabulary = UnigramVocabulary(
        read_piece_probabilities(tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    )
    return count_tokens(read(spark, data_dir), vocabulary)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, using a cosine similarity threshold of 0.93."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), 0.93)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a word unigram baseline."""
    docs = read(spark, data_dir)
    train_docs = docs.filter(~held_out(LANGUAGE_MODEL_FOLDS))
    word_model = fit_word_model(train_docs)
    # Ids may be duplicated or null, so join the two scores on a hash of the id and text.
    mixer_scores = score_texts(
        docs.select(row_key().alias("doc_id"), "text"), fit_context_mixer(train_docs)
    )
    mixer_scores = ScratchSpace(spark).keep(
        mixer_scores.withColumnRenamed("doc_id", "row_key")
    )
    word_scores = score_words(docs, word_model, row_key().alias("row_key"))
    keys = ["row_key"]
    count_cols = (
        "n_tokens",
        "n_known",
        lit(word_model.tokens).cast("long").alias("train_tokens"),
    )
    return join_lookup(
        word_scores,
        mixer_scores.dropDuplicates(keys),
        keys,
        hot=HotKeys(mixer_scores, keys),
    ).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning each one's line counts and a SHA-256 of its remaining text."""
    deduped = dedup_lines(read(spark, data_dir).select("doc_id", "text"))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to positions in 1,024-token sequences, with a checksum of each chunk's token ids."""
    chunks = tokenize_and_split(
        read(spark, data_dir), tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language."""
    docs = read(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    )
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose sets of four-word shingles are at least 80% similar."""
    return near_duplicate_texts(read(spark, data_dir), SimilarityCriterion(words=4))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. ``base_failed`` flags those that are too short or too repetitive."""
    docs = read(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed"
    return apply_cascade(docs, plan_cascade(docs), metrics).selectExpr(
        "doc_id", *metrics, base_failed, "kept"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source's share of the characters by the square root of its size."""
    return mix_sources(read(spark, data_dir), size=col("n_chars"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    labels = read(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))
    with ScratchSpace(spark) as scratch:
        return fit_toxicity_model(
            labelled_texts(read(spark, data_dir), labels, scratch)
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = score_toxicity(read(spark, data_dir), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")
