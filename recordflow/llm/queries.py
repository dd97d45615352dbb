"""Queries that run each operator with production settings: ``(spark, data_dir) -> DataFrame``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.additive_models import score_texts
from recordflow.llm.decontamination import find_leaks
from recordflow.llm.html_extraction import extract_main_text
from recordflow.llm.language_id import fit_language_model, identify_language
from recordflow.llm.near_duplicates import near_duplicate_groups
from recordflow.llm.odd_sketches import Sketcher
from recordflow.llm.packing import pack_by_retrieval
from recordflow.llm.ppm import code_bits, fit_ppm
from recordflow.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from recordflow.llm.quality_rules import evaluate_quality
from recordflow.llm.surrogates import replace_entities
from recordflow.llm.tasks import repartition_for_cores
from recordflow.llm.token_counts import length_histogram
from recordflow.llm.unigrams import fit_unigrams
from recordflow.sources.tables import table_path
from recordflow.workspace import materialize

log = logging.getLogger(__name__)

# Spark redacts config values whose key contains "secret". Set this for any production corpus.
SECRET_SETTING = "spark.recordflow.surrogates.secret"
EXAMPLE_SECRET = "example-secret"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_cores(read(spark, data_dir, "documents"))


def surrogate_secret(spark: SparkSession) -> str:
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    log.warning("%s is not set, so anyone can work out the surrogates", SECRET_SETTING)
    return EXAMPLE_SECRET


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with the totals if that length were the context limit."""
    return length_histogram(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read(spark, data_dir, "benchmark")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(5, 0)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_by_retrieval(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, rule votes and quality filter result."""
    return evaluate_quality(read_documents(spark, data_dir), keep=["doc_id"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two of three folds."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", _is_held_out(3, 1))
    features_df = materialize(with_statistics(docs).drop("text"), "statistics")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    model = fit_quality_model(features_df.where("NOT held_out").join(labels, "doc_id"))
    return score_quality(features_df, model).drop("statistics")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Sketcher(shingle_words=4)
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PPM and unigram log10 probability, training on six of seven folds."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", _is_held_out(7, 2))
    train_df = docs.where("NOT held_out")
    unigrams = fit_unigrams(train_df)
    scored_df = score_texts(
        docs, keep=["doc_id", "held_out"], words=unigrams, ppm=fit_ppm(train_df)
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        F.col("words.length").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.score").alias("base_score"),
        F.col("ppm.score").alias("score"),
        (code_bits(F.col("ppm.score")) / F.col("ppm.length")).alias("bits_per_byte"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogates."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_entities(docs, surrogate_secret(spark))


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    """Flag documents in the test fold. A null ``doc_id`` belongs to no fold and yields null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == test_fold).alias(
        "held_out"
    )
