"""Jobs over a folder of tables: each reads what it needs and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm import decontaminate, exact_dedup, host_trust, jaccard_join, main_text, mixture, private_data, quality, repeats, simhash, warc
from galeframe.llm.storage import shared_path
from galeframe.session import file_uri


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which one of them to keep."""
    return exact_dedup.exact_copies(read(spark, data_dir, "documents").select("doc_id", "text"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 0.8 of their five-word shingles, grouped into classes."""
    return jaccard_join.similar_texts(read(spark, data_dir, "documents").select("doc_id", "text"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether it is selected."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    graded = quality.grade(docs, quality.train(docs, read(spark, data_dir, "labels")))
    return graded.select("doc_id", "expected_grade", "top_probability",
                         (F.col("top_probability") >= quality.LEAST_PROBABILITY).alias("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.array_max("leaks.coverage").alias("coverage"), F.col("leaks.item_id").alias("item_ids"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in a mixture of all sources that favours small ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source", F.length("text").alias("chars"))
    mixed = mixture.mix(docs, mixture.tempered_weights(docs))
    return mixed.select("doc_id", "source", "slot", "place", "chars")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by URL rules and by the trust and distrust of their hosts."""
    return host_trust.judge_urls(read(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives to a new shared folder and list the records read back from them."""
    folder = file_uri(spark, shared_path(spark, "warc"))
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which passages of 50 words or more each document shares with others."""
    return repeats.repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds email and IP addresses, card and phone numbers, and terms that reveal them."""
    return private_data.span_digest(private_data.private_spans(read(spark, data_dir, "documents").select("doc_id", "text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without navigation, adverts, comments and markup."""
    return main_text.main_texts(read(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have fingerprints that differ in at most two bits, grouped over such links."""
    return simhash.near_copies(read(spark, data_dir, "documents").select("doc_id", "text"))
