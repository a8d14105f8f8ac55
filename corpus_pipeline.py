"""From raw documents to token files: five stages, each stored before the next one reads it.

Documents in other languages than the corpus is to have go first, then near copies and documents that
hold benchmark passages. What is left is put in the order of the training mix
and written as token ids in that order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm.decontaminate import decontaminate
from haulstar.llm.language_id import has_letter, language_of, train_language_model
from haulstar.llm.mixing import mix_sources
from haulstar.llm.queries import held_out, read_table, token_counts
from haulstar.llm.simhash import drop_near_copies
from haulstar.session import ensure_checkpoint_dir


#: Languages that stay in the corpus, as the labels name them.
LANGUAGES = ("de", "en", "es", "fr")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Keep documents that the model finds to be in one of ``languages``.

    Where no labels teach a model, all documents that hold a letter stay.
    """
    model = train_language_model(docs.where(~held_out())) if "lang" in docs.columns else None
    if model is None or not model.families:
        return docs.where(has_letter("text"))
    return docs.where(language_of("text", model)["lang"].isin(*languages))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return drop_near_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the training mix."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order the documents are stored in, or by doc_id if they come from no file."""
    try:
        docs.select("_metadata.file_name", "_metadata.row_index").schema
    except AnalysisException:
        return token_counts(docs)
    # Part numbers have five digits, or more from the 100,000th file on.
    name = F.col("_metadata.file_name")
    return token_counts(docs, [F.length(name), name, F.col("_metadata.row_index")])


STAGES = [
    ("language_id", keep_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the last stage's result."""
    folder = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
