"""Mix sources to target weights using recursive multivariate hypergeometric splitting.

Each source is treated as a stream of words: its documents in a seeded order, repeated for each epoch
and truncated at the source's target. The stream is split into blocks, and the block count is the source's
quota. A binary tree over the output shards splits the quotas at each node by hypergeometric sampling, so
per-shard counts are distributed as in a global shuffle of all blocks. Each shard then takes a contiguous
range from a permutation of each source's blocks, and shuffles the documents that start in those blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paycohort.llm.batches import explode_indices
from paycohort.llm.corpus import (
    Weights,
    deduplicate_by_id,
    collect_source_sizes,
    resolve_weights,
)
from paycohort.operators.ordering import add_running_totals
from paycohort.runtime import materialise, create_small_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LEVELS_PER_STAGE = 6

_NODES_SCHEMA = (
    "first_shard long, end_shard long, first_draws array<long>, quotas array<long>"
)
_SOURCES_SCHEMA = "name string, source_index long, source_size long, target double"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The output has `budget` times the corpus word count, and each document appears at most `max_epochs` times.
    Each shard contains up to `shard_blocks` blocks of `block_words` words.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for documents (`doc_id`, `source`, `text`), computed without shuffling any text.

    A document's size is its word count, split on ASCII whitespace. Documents are sampled whole, except
    for the last one of each source, which is truncated so that the source meets its target exactly.
    The plan depends only on the rows and the config, not on row order or partitioning.

    Null and empty texts have size 0 and are never sampled. Null is treated as a separate source and as a
    valid id. Rows with the same id, source and text are deduplicated; other rows that share an id are
    separate documents. Empty input produces an empty mix. Other columns do not affect the plan.
    """

    docs: DataFrame
    sized: DataFrame
    draws: DataFrame

    @classmethod
    def plan(cls, docs: DataFrame, config: MixConfig) -> MixPlan:
        spark = docs.sparkSession
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        doc_sizes = materialise(
            docs.select(
                _document_key().alias("id"), "source", size.alias("size")
            ).distinct()
        )

        sizes = collect_source_sizes(doc_sizes, "size")
        targets = compute_capped_targets(
            list(sizes.values()), resolve_weights(list(sizes), config.weights), config
        )
        source_stats = create_small_df(
            spark,
            list(zip(sizes, count(), sizes.values(), targets)),
            StructType.fromDDL(_SOURCES_SCHEMA),
        )

        def join_source_stats(df: DataFrame) -> DataFrame:
            return df.join(
                F.broadcast(source_stats), F.col("source").eqNullSafe(F.col("name"))
            ).drop("name")

        sort_keys = [F.xxhash64(F.lit(config.seed), "id"), "id"]
        ordered_docs = join_source_stats(
            add_running_totals(
                doc_sizes, sort_keys, {"size": F.col("size")}, ["source"]
            )
        )
        quotas = [-(-round(target) // config.block_words) for target in targets]
        draws = _replicate_documents(ordered_docs, config).join(
            assign_blocks_to_shards(spark, quotas, config), ["source_index", "block"]
        )
        return cls(docs, join_source_stats(doc_sizes), draws)

    def summary(self) -> DataFrame:
        """Return each document's size, source size and target, sampled word count and assigned shards."""
        sampled = self.draws.groupBy("id").agg(
            F.sum("words").alias("taken"), F.collect_list("shard").alias("shards")
        )
        return self.sized.join(sampled, "id", "left").select(
            "id.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.concat_ws(",", F.sort_array("shards").cast("array<string>")).alias(
                "shards"
            ),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with each shard in a single partition and in shuffled order.

        Appends `shard` and `epoch` to the input columns, replacing existing columns with those names.
        """
        keyed_docs = self.docs.select(
            _document_key().alias("id"), F.struct("*").alias("row")
        )
        copies = self.draws.join(deduplicate_by_id(keyed_docs, F.lit(0)), "id")
        truncated_text = F.regexp_substr(
            "row.text", F.format_string(r"\A(?:\s*+\S++){%d}+", "words")
        )
        text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        )
        row = (
            F.col("row")
            .withField("text", text)
            .withField("shard", F.col("shard"))
            .withField("epoch", F.col("epoch"))
        )
        # Shards are equal in size, so round-robin assignment balances the tasks; hash partitioning would cause skew.
        n_tasks = int(self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sharded = copies.select("shard", "position", row.alias("row"))
        partitioned = sharded.repartitionById(
            n_tasks, (F.col("shard") % n_tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", "position").select("row.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[float]:
    """Allocate the budget by weight, capping each source at `max_epochs` and redistributing the excess by weight."""
    targets = [0.0] * len(sizes)
    remaining_words = Fraction(config.budget) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    active_sources = [source for source in range(len(sizes)) if weights[source]]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        allocation = min(
            remaining_words * Fraction(weights[source]) / remaining_weight,
            config.max_epochs * sizes[source],
        )
        targets[source] = float(allocation)
        remaining_words = remaining_words - allocation
        remaining_weight = remaining_weight - Fraction(weights[source])
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], config: MixConfig
) -> DataFrame:
    """Assign a `shard` to each (`source_index`, `block`). Shard sizes differ by at most one block.

    Each stage expands the tree by a few levels, so no task holds more than a small part of it. Each node
    is seeded by its position in the tree, so task retries are deterministic.
    """
    n_shards = -(-sum(quotas) // config.shard_blocks)
    root = [(0, n_shards, [0] * len(quotas), quotas)] if n_shards else []
    nodes = create_small_df(spark, root, StructType.fromDDL(_NODES_SCHEMA))
    for _ in range(0, (n_shards - 1).bit_length(), LEVELS_PER_STAGE):
        nodes = nodes.mapInArrow(
            partial(_expand_nodes, seed=config.seed), _NODES_SCHEMA
        ).repartition("first_shard")
    map_to_blocks = partial(_map_draws_to_blocks, totals=quotas, seed=config.seed)
    # Force a sort-merge join: Spark would estimate this table's size from its single root row and broadcast it.
    return nodes.mapInArrow(
        map_to_blocks, "source_index long, block long, shard long"
    ).hint("merge")


def sample_hypergeometric(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts of `n` items sampled without replacement, for a population of any size.

    Items are sampled independently, then added or removed at random until there are exactly `n`.
    Every step treats all items symmetrically, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


class _ShardNode(NamedTuple):
    """A range of shards and the range of each source's draws assigned to them."""

    first_shard: int
    end_shard: int
    first_draws: Sequence[int]
    quotas: Sequence[int]

    def children(self, seed: int) -> list[_ShardNode]:
        first = self.first_shard
        end = self.end_shard
        draws = self.first_draws
        quotas = np.array(self.quotas)
        if end - first == 1:
            return [self]
        middle = (first + end) // 2
        n_left = int(quotas.sum()) * (middle - first) // (end - first)
        left = sample_hypergeometric(
            quotas, n_left, np.random.default_rng([seed, first, end])
        )
        return [
            _ShardNode(first, middle, draws, left),
            _ShardNode(middle, end, draws + left, quotas - left),
        ]


def _iter_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[_ShardNode]:
    return (
        _ShardNode(**row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )


def _expand_nodes(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for root in _iter_nodes(batches):
        level = [root]
        for _ in range(LEVELS_PER_STAGE):
            level = [child for node in level for child in node.children(seed)]
        yield pa.RecordBatch.from_pylist([node._asdict() for node in level])


def _map_draws_to_blocks(
    batches: Iterable[pa.RecordBatch], totals: Sequence[int], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map draw d of a source to block (stride * d + shift) mod quota, where the stride is coprime to the quota."""
    moduli = np.maximum(totals, 1)
    starts, shifts = np.random.default_rng(seed).integers(moduli, size=(2, len(moduli)))
    strides = np.array(
        [
            next(s for s in count(start) if math.gcd(s, n) == 1)
            for start, n in zip(starts, moduli)
        ]
    )
    for shard in _iter_nodes(batches):
        # Use Python integers because the product can overflow 64 bits.
        first_blocks = (
            (strides.astype(object) * shard.first_draws + shifts) % moduli
        ).astype(np.int64)
        source, offset = explode_indices(np.array(shard.quotas))
        block = (first_blocks[source] + strides[source] * offset) % moduli[source]
        yield pa.record_batch(
            {
                "source_index": source,
                "block": block,
                "shard": np.full_like(block, shard.first_shard),
            }
        )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("content")
    )


def _replicate_documents(ordered_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each per-epoch document copy that starts before its source's target, with its block and sampled word count."""
    start = (
        F.col("epoch") * F.col("source_size") + F.col("running_size") - F.col("size")
    )
    copies = ordered_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max(config.max_epochs - 1, 0))))
    )
    return copies.select(
        "id",
        "size",
        "source_index",
        "epoch",
        F.least("size", F.rint("target").cast("long") - start).alias("words"),
        F.floor(start / config.block_words).alias("block"),
        F.xxhash64(F.lit(config.seed), "epoch", "id").alias("position"),
    ).filter("words > 0")
