"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.decontamination import drop_contaminated
from recordflow.llm.near_duplicates import drop_near_duplicates
from recordflow.llm.packing import pack_by_retrieval
from recordflow.llm.quality_rules import drop_low_quality
from recordflow.llm.queries import read, read_documents, surrogate_secret
from recordflow.llm.surrogates import replace_entities
from recordflow.workspace import materialize_step, drop_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    replaced = replace_entities(docs, surrogate_secret(spark), count=None)
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences, returned as chunks with token IDs."""
    return pack_by_retrieval(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage, then earlier intermediates are dropped.
    """
    docs = read_documents(spark, sf_dir)
    materialized = []
    for name, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
        drop_materialized(*materialized)
        materialized = [docs]
    return docs
