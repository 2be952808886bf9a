"""Jobs that run each operator on a full table in a data directory, using the corpus build settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.llm.chosen_path import jaccard_join
from paycohort.llm.corpus import read
from paycohort.llm.licences import scan_licences
from paycohort.llm.mixing import MixPlan, MixConfig
from paycohort.llm.neighbours import GraphIndex
from paycohort.llm.ordinal import OrdinalModel
from paycohort.llm.packing import pack_documents
from paycohort.llm.projection_forest import find_near_duplicate_vectors
from paycohort.llm.quality import fit_quality, score_quality
from paycohort.llm.quotations import thread_messages, build_transcripts
from paycohort.llm.secret_scan import PATTERNS, scan_secrets
from paycohort.llm.style_tree import extract_main_text

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXIC, JUNK, SOUND = 0, 1, 2
# Notices that are counted separately in the licence report.
BASE_NOTICES = ("mit license", "apache license", "general public license")


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Return one row per document with its size, its source's size and target, and its sampled word count."""
    return MixPlan.plan(read(spark, data_dir, "documents"), recipe).summary()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is a multiple of `query_every`."""
    embeddings = read(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page with its main text and character count."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train an ordinal quality model on the labels table, mapped to the grades `TOXIC`, `JUNK` and `SOUND`.

    `TOXIC` is the lowest grade, so its score range has no lower bound. A single insult can therefore carry
    enough weight to reject a text, while ten insults still score within the same grade.
    """
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when(F.col("quality") == 1, SOUND)
    )
    labels = read(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return fit_quality(read(spark, data_dir, "documents"), labels)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with its expected grade, probability of being `SOUND`, and `kept` flag."""
    scored = score_quality(
        read(spark, data_dir, "documents"), train_quality_model(spark, data_dir), SOUND
    )
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chat transcripts in reply order, removing quoted text and splitting long conversations into parts."""
    return build_transcripts(thread_messages(read(spark, data_dir, "conversations")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with its links and cluster at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into source-stratified sequences. Return one row per chunk with a checksum of its token ids."""
    chunks = pack_documents(read(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedding with its links and component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with its base notice positions, all licences and restriction `score`."""
    scanned = scan_licences(read(spark, data_dir, "documents")).select(
        "doc_id", "licences.*"
    )
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(base_matches["label"], "labels")), ","
        ).alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with match counts per pattern, a hash of their spans, and all finding spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
