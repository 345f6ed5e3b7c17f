"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept. All but the last return rows with the
columns of ``documents``; the last returns pieces of token sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.language import identify_language, learn_profiles
from feedloom.llm.mixing import mix_sources
from feedloom.llm.near_duplicates import group_near_duplicates
from feedloom.llm.packing import pack_documents
from feedloom.llm.repeated_passages import remove_repeated_passages
from feedloom.session import stage, use_job_settings

#: Weights of the sources in code point order, repeated.
SOURCE_WEIGHTS = [5, 2, 1]

Apply = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_job_settings(apply: Apply) -> Apply:
    """Run a stage under the library's session settings, which bound its Python workers' memory."""
    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        use_job_settings(spark)
        return apply(spark, docs, folder)

    return run_stage


@with_job_settings
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told.

    These are null texts, texts without letters and texts that share no n-gram with any
    labelled language. Without labels no language is known, and every text that has a letter
    stays.
    """
    profiles = learn_profiles(docs)
    if not profiles.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (docs.withColumn("_score", identify_language("text", profiles)["score"])
            .where("_score > 0").select(docs.columns))


@with_job_settings
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are one document and stay or go together.
    """
    repeated = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


@with_job_settings
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shorten each text by the passages that an earlier document has already."""
    return (remove_repeated_passages(docs)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


@with_job_settings
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat whole documents so that the sources come near their weights.

    Rows that share an id are repeated equally often.
    """
    copies = (mix_sources(docs, SOURCE_WEIGHTS, whole=True).where("taken > 0")
              .groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max(F.expr("taken div size")).cast("int").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(docs.columns))


@with_job_settings
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), f"corpus-{name}")
    return docs
