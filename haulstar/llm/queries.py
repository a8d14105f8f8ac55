"""Corpus queries: each applies one operator to a whole table and reduces its output to one row per document or page."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm.decontaminate import match_report
from haulstar.llm.html_text import main_text, train_content_model
from haulstar.llm.labelled_pages import labelled_pages
from haulstar.llm.language_id import identify_languages, train_language_model
from haulstar.llm.line_dedup import remove_repeated_lines
from haulstar.llm.mixing import mix_order
from haulstar.llm.periodic_runs import periodic_runs
from haulstar.llm.quality_rules import judge_quality
from haulstar.llm.simhash import simhash_groups
from haulstar.llm.substring_dedup import remove_repeated_passages
from haulstar.llm.token_files import read_token_files, write_token_files
from haulstar.llm.top_k_search import top_k
from haulstar.llm.url_filter import RULES, judge_urls
from haulstar.session import ensure_checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Every fourth document, by checksum of its id, is kept from training to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with its confidence."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages that earlier documents hold cut out."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with runs of lines that earlier documents hold cut out."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the training order that keeps sources at their target shares."""
    return mix_order(read_table(spark, folder, "documents")).select("doc_id", "source", "slot", "turn")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def token_counts(docs: DataFrame, order: list[Column | str] | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder; place, length and checksum of each document as read back."""
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files, in ascending doc_id order."""
    return token_counts(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    model = train_content_model(labelled_pages())
    texts = read_table(spark, folder, "pages").select("page_id", "url", main_text("html", model).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and of which items."""
    found = match_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate")


def run_report(docs: DataFrame) -> DataFrame:
    """Number, longest one and digest of each document's periodic runs, and a digest of its text without repeats."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector, among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
