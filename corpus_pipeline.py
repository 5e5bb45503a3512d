"""Prepare a training corpus: filter, deduplicate, decontaminate, mask and pack documents.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before it kept. All
but the last return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import decontamination, ngram_join, packing, personal_data, toxicity
from gaugeline.llm.columns import held_out, unused
from gaugeline.llm.tokens import default_tokenizer
from gaugeline.session import new_workspace
from gaugeline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out())
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    new = unused(docs, "toxicity")
    return toxicity.score(docs, model, new).where(F.col(new) < 0.5).drop(new)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    groups = ngram_join.similar_components(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(root, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put placeholders in place of personal data; a null text keeps its ``n_chars``."""
    masked = personal_data.mask_personal_data(docs).select(docs.columns)
    n_chars = F.coalesce(F.length("text"), "n_chars")
    return masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read by the next."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
