"""Jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm import (
    collocations, decontamination, exact_copies, host_reputation, license_scan, line_frequency, packing, similar_texts, token_files, toxicity, warc)
from reachgrid.llm.scratch import Scratch


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 1,024 ids."""
    return packing.pack_documents(spark, _table(spark, data_dir, "documents"), with_ids=False)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids and report what the files hold."""
    path = Scratch(spark).path("token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each stays."""
    return exact_copies.copy_groups(spark, _table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by its host's reputation."""
    return host_reputation.judge_urls(spark, _table(spark, data_dir, "pages")).withColumns(
        {"good_share": F.round("good_share", 6), "upper": F.round("upper", 6)})


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 hundredths or more."""
    return similar_texts.near_copies(spark, _table(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    found = decontamination.find_passages(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    items = F.array_join("found.items", ",")
    return found.select("row.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.encode(items, "UTF-8"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    scanned = license_scan.license_spans(spark, _table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["template"] < len(license_scan.PHRASES))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first"])
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records and report what the archives hold."""
    path = Scratch(spark).path("archives")
    warc.write_warc(_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document's toxicity, from 0 to 2."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    scored = toxicity.with_severity(spark, docs, model)
    return scored.select("row.doc_id", F.round("severity", 6).alias("severity"), (F.col("severity") >= toxicity.TOXIC).alias("toxic"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept once its source's boilerplate lines are gone."""
    judged = line_frequency.judge_documents(spark, _table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("row.doc_id", "measures.*", "base_failed", "kept", "removed_words")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(spark, _table(spark, data_dir, "documents"))
