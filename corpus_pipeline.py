"""Pipeline from raw documents to packed training windows: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.llm.chosen_path import drop_near_duplicates
from paycohort.llm.corpus import read
from paycohort.llm.jobs import SOUND, TRAINING_MIX, train_quality_model
from paycohort.llm.mixing import MixPlan
from paycohort.llm.packing import pack_documents
from paycohort.llm.quality import select_quality
from paycohort.llm.secret_scan import redact_secrets
from paycohort.runtime import new_shared_path


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop blank, junk and toxic texts using a model trained on the labels in `data_dir`. Keep all rows if there are no labels."""
    return select_quality(docs, train_quality_model(spark, data_dir), SOUND)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact, near and whole-row duplicates, keeping one row with the smallest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and null texts and texts without secrets are unchanged."""
    return _refresh_char_count(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Texts without words are dropped."""
    nested_df = docs.select(
        "doc_id", "source", "text", F.struct("*").dropFields("text").alias("rest")
    )
    mixed_df = MixPlan.plan(nested_df, TRAINING_MIX).documents()
    return _refresh_char_count(mixed_df.select("text", "rest.*").select(docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split every row into window segments in the mix's proportions. `queue_start` distinguishes copies of a document."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage writes Parquet to a new subdirectory of `output_dir` named after the stage, which the next
    stage reads. `output_dir` defaults to a new path in the session's shared directory.
    """
    output_dir = output_dir or new_shared_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
