"""Jaccard self-join on word n-grams using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each distinct n-gram set is represented by a fixed-length signature of MinHash tokens. A run starts with
all sets in one bucket and splits it recursively on tokens sampled per bucket, so sets that share a sampled
token stay together. Small buckets are compared by brute force on their signatures, and buckets whose sets
are too similar to separate are not split further. Enough runs to reach the target recall are executed
together, and their candidates are then verified against the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paycohort.llm.batches import iter_texts, align_batches_to_groups
from paycohort.llm.corpus import deduplicate_by_id
from paycohort.llm.links import (
    compare_within_groups,
    annotate_exact_duplicates,
    summarize_links,
    count_intersections,
    find_component_roots,
    compress_paths,
)
from paycohort.operators.frames import union_by_name
from paycohort.operators.skew import add_salted_group_aggregates
from paycohort.runtime import materialise_and_coalesce

N_TOKENS = 128
SPLITS_PER_ROUND = 3
# The recall guarantee holds for pairs whose buckets need up to this many splits. Most need far fewer.
PLANNED_SPLITS = 12
BLOCK_NGRAMS = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    n: int = 5,
    recall: float = 0.99,
    bucket_rows: int = 128,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Return one row per document: `doc_id`, `n_links` (number of other documents directly linked), `class_id`
    (smallest id in its connected component) and `kept` (whether `doc_id` equals `class_id`). Pairs below
    the threshold are never linked, identical sets always are, and a pair exactly at the threshold is linked
    with probability at least `recall`. Buckets of up to `bucket_rows` sets are compared by brute force,
    and verification uses blocks of about `block_rows` rows.

    Texts are lowercased, split on ASCII whitespace and never truncated. A text with fewer than `n` words
    has one n-gram; a null or blank text has none and is never linked. Rows with a null id are dropped.
    Rows that share an id are deduplicated, keeping the text with the smallest hash.
    Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    signatures_df = texts_df.mapInArrow(
        partial(_compute_minhashes, n=n, seed=seed),
        "id long, version long, size long, digest binary, tokens binary, bits long",
    )
    annotated_df = annotate_exact_duplicates(
        materialise_and_coalesce(deduplicate_by_id(signatures_df, "version"))
    )
    distinct_sets_df = annotated_df.filter("id = original AND size > 0")

    candidates_df = _find_candidates(
        distinct_sets_df,
        threshold,
        compute_required_runs(recall, threshold),
        bucket_rows,
    )
    block_load = F.greatest(
        F.lit(1 / block_rows), F.least(F.col("size") / BLOCK_NGRAMS, F.lit(1.0))
    ).alias("load")
    memberships_df = materialise_and_coalesce(
        candidates_df.join(distinct_sets_df, "id").select(
            "id", F.col("root").alias("group"), block_load, "copies"
        )
    )
    candidate_ids_df = memberships_df.groupBy("id").agg(F.max("copies").alias("copies"))
    payloads_df = materialise_and_coalesce(
        deduplicate_by_id(texts_df, "version")
        .select("id", F.col("text").alias("payload"))
        .join(candidate_ids_df, "id")
    )
    link_counts_df = compare_within_groups(
        memberships_df, payloads_df, _JaccardSimilarity(n, threshold)
    )
    return summarize_links(annotated_df, link_counts_df).select(
        F.col("id").alias("doc_id"),
        F.col("root").alias("class_id"),
        "n_links",
        (F.col("id") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, preserving all columns.

    Rows with a null id or no words are never clustered with other documents and are kept.
    """
    kept_ids_df = (
        jaccard_join(docs, threshold, **options)
        .filter("kept")
        .select(F.col("doc_id").alias("id"))
    )
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduplicated_df = deduplicate_by_id(keyed_df, F.xxhash64("row.text")).join(
        kept_ids_df, "id", "left_semi"
    )
    return deduplicated_df.select("row.*").union(docs.filter(F.isnull("doc_id")))


def compute_required_runs(recall: float, threshold: float) -> int:
    """Return the number of runs needed for a pair at the threshold to share a path with probability `recall`."""
    match_fraction = np.arange(N_TOKENS + 1) / N_TOKENS
    binomial_pmf = [
        math.comb(N_TOKENS, k) * threshold**k * (1 - threshold) ** (N_TOKENS - k)
        for k in range(N_TOKENS + 1)
    ]
    n_branches, extra_branch_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(N_TOKENS + 1)
    for _ in range(PLANNED_SPLITS):
        extinction_prob = 1 - match_fraction * survival_prob
        survival_prob = 1 - extinction_prob**n_branches * (
            1 - extra_branch_prob + extra_branch_prob * extinction_prob
        )
    for n_runs in range(1, 1000):
        if np.dot(binomial_pmf, (1 - survival_prob) ** n_runs) <= 1 - recall:
            return n_runs
    raise ValueError(
        f"a recall of {recall} is out of reach at a threshold of {threshold}"
    )


def hash_ngrams(text: str, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word n-grams."""
    words = text.lower().encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    ngrams = hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    ngrams.sort()
    return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Exact Jaccard similarity between texts. The distance `1 - similarity` is a metric."""

    n: int
    threshold: float

    def linked(self, payloads: pa.Array, left: slice, right: slice) -> np.ndarray:
        ngram_sets = list(self._sets(payloads))
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        intersection_sizes = count_intersections(
            np.concatenate(ngram_sets), sizes, left, right
        )
        return (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= self.threshold
        )

    def central(self, payloads: pa.Array, reference_payloads: pa.Array) -> np.ndarray:
        ngrams, doc_frequencies = np.unique(
            np.concatenate(list(self._sets(reference_payloads))), return_counts=True
        )
        centroid = ngrams[2 * doc_frequencies > len(reference_payloads)]
        intersection_sizes, sizes = np.array(
            [
                (np.isin(doc_ngrams, centroid).sum(), len(doc_ngrams))
                for doc_ngrams in self._sets(payloads)
            ]
        ).T
        return (
            intersection_sizes / (sizes + len(centroid) - intersection_sizes)
            > (1 + self.threshold) / 2
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (hash_ngrams(text, self.n) for text in iter_texts(texts))


def _find_candidates(
    sets_df: DataFrame, threshold: float, n_runs: int, bucket_rows: int
) -> DataFrame:
    """Return candidate groups as (`id`, `root`) rows, where potentially similar sets share a root."""
    signatures_df = sets_df.select("id", "tokens", "bits")
    paths_df = signatures_df.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(n_runs).cast("long")))
    )
    small_bucket_dfs, similar_bucket_dfs = [], []
    while True:
        for _ in range(SPLITS_PER_ROUND):
            paths_df = _extend_paths(paths_df, threshold)
        aggregates = {"n_sets": F.count("*"), "members": F.bit_xor(F.xxhash64("id"))}
        buckets_df = materialise_and_coalesce(
            add_salted_group_aggregates(
                paths_df.select("id", "path"), "path", "id", **aggregates
            ).filter("n_sets > 1")
        )
        small_bucket_dfs.append(
            buckets_df.filter(F.col("n_sets") <= bucket_rows).select("id", "members")
        )
        large_buckets_df = buckets_df.filter(F.col("n_sets") > bucket_rows).select(
            "id", "path"
        )
        if not large_buckets_df.count():
            break

        # Near-duplicates of the same text have a pairwise similarity of about threshold**2.
        is_similar = _estimate_mean_similarity("bits") >= threshold**2
        members_df = materialise_and_coalesce(
            large_buckets_df.join(signatures_df, "id")
        )
        flagged_df = materialise_and_coalesce(
            add_salted_group_aggregates(
                members_df, "path", "id", is_alike=is_similar, root=F.min("id")
            )
        )
        similar_bucket_dfs.append(flagged_df.filter("is_alike").select("id", "root"))
        paths_df = flagged_df.filter("NOT is_alike")
        if not paths_df.count():
            break

    # Many paths produce identical buckets. Deduplicate by membership hash so that each is searched only once.
    buckets_df = (
        union_by_name(small_bucket_dfs)
        .repartition("id")
        .distinct()
        .join(signatures_df, "id")
    )
    sorted_df = buckets_df.repartition("members").sortWithinPartitions("members")
    links_df = sorted_df.mapInArrow(
        partial(_link_within_buckets, threshold=threshold), "id long, root long"
    )
    # Different paths through one cluster yield several roots, most of which resolve to the same root.
    return compress_paths(
        materialise_and_coalesce(
            union_by_name([links_df, *similar_bucket_dfs]).distinct()
        )
    )


def _extend_paths(paths_df: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with the set's tokens at positions sampled per path, giving 1 / threshold branches on average."""
    uniform_sample = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    branches = F.sequence(F.lit(1), F.floor(uniform_sample + 1 / threshold).cast("int"))
    token_index = F.pmod(F.xxhash64("path", "branch"), F.lit(N_TOKENS)).cast("int")
    token = F.substring("tokens", token_index * 2 + 1, 2)
    return paths_df.withColumn("branch", F.explode(branches)).withColumn(
        "path", F.xxhash64("path", "branch", token)
    )


def _estimate_mean_similarity(sketch_col: str) -> Column:
    """Estimate the mean pairwise Jaccard similarity by aggregating 1-bit MinHash sketches."""
    bit_means = F.array(
        *(F.avg(F.getbit(sketch_col, F.lit(bit_index))) for bit_index in range(64))
    )
    return (
        F.aggregate(bit_means, F.lit(0.0), lambda acc, mean: acc + (2 * mean - 1) ** 2)
        / 64
    )


def _compute_minhashes(
    batches: Iterable[pa.RecordBatch], n: int, seed: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=(N_TOKENS, 1), dtype=np.uint32)
        | 1
    )
    for batch in batches:
        minhashes = np.full((len(batch), N_TOKENS), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for row, (doc_id, text) in enumerate(
            zip(batch["id"].to_pylist(), iter_texts(batch["text"]))
        ):
            ngrams = hash_ngrams(text, n)
            sizes.append(len(ngrams))
            digests.append(
                xxh3_128_digest(ngrams) if len(ngrams) else str(doc_id).encode()
            )
            hashes32 = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
            for start in range(0, len(hashes32), 1024):
                np.minimum(
                    minhashes[row],
                    (multipliers * hashes32[start : start + 1024]).min(axis=1),
                    out=minhashes[row],
                )
        # The high bits of a minimum are biased towards zero, so rehash before truncating to 16 bits.
        tokens = ((minhashes * _HASH_MULTIPLIER) >> np.uint64(48)).astype(np.uint16)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "size": sizes,
                "digest": digests,
                "tokens": [row.tobytes() for row in tokens],
                "bits": np.packbits(tokens[:, :64] & 1, axis=1).view(np.int64).ravel(),
            }
        )


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Within each bucket, link sets whose MinHash similarity meets the threshold, allowing for estimation error."""
    min_matching_tokens = N_TOKENS * threshold - 4 * math.sqrt(
        N_TOKENS * threshold * (1 - threshold)
    )
    for batch in align_batches_to_groups(batches, "members"):
        ids = batch["id"].to_numpy()
        bucket_keys = batch["members"].to_numpy()
        tokens = np.frombuffer(
            b"".join(batch["tokens"].to_pylist()), np.uint16
        ).reshape(-1, N_TOKENS)
        remaining_in_bucket = (
            np.searchsorted(bucket_keys, bucket_keys, "right") - np.arange(len(ids)) - 1
        )
        pairs = []
        for offset in range(1, remaining_in_bucket.max() + 1):
            left_indices = np.flatnonzero(remaining_in_bucket >= offset)
            left_indices = left_indices[
                np.count_nonzero(
                    tokens[left_indices] == tokens[left_indices + offset], axis=1
                )
                >= min_matching_tokens
            ]
            pairs.append([left_indices, left_indices + offset])
        pairs = np.hstack(pairs)
        linked_indices = np.unique(pairs)
        yield pa.record_batch(
            {
                "id": ids[linked_indices],
                "root": find_component_roots(ids, *pairs)[linked_indices],
            }
        )
