"""Turns raw documents into packed training sequences, stage by stage.

Every stage but the last takes and returns rows with the columns of ``documents``. What a
stage decides takes effect: rejected documents and copies are gone, and passages of
benchmark items are cut out of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm import decontamination, exact_copies, packing, similar_texts, toxicity
from reachgrid.llm.scratch import Scratch

#: A document is dropped when benchmark passages make up more than this share of its words.
MOST_BENCHMARK = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected severity is that of toxic ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_severity(spark, docs, model).where(F.col("severity") < toxicity.TOXIC).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest identifier, of each group of near copies."""
    kept = similar_texts.near_copies(spark, docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_key"])
    return docs.join(kept, same, "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that are mostly such passages."""
    found = decontamination.find_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = found.where(decontamination.hit_words() <= MOST_BENCHMARK * F.col("found.n_words"))
    text = F.coalesce("found.kept_text", "row.text")
    changed = {"text": text, "n_chars": F.when(F.col("found.kept_text").isNull(), F.col("row.n_chars")).otherwise(F.length(text).cast("long"))}
    return clean.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 ids: sequence_id, doc_ids, length, ids."""
    return packing.sequences(packing.pack_documents(spark, docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each stage's rows are written and read again."""
    scratch, docs = Scratch(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, sf_dir), f"stage_{i}")
        scratch.drop(f"stage_{i - 1}")
    return docs
