"""Approximate nearest neighbour search by inner product, using a sharded graph index with robust pruning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm import pruned_graph
from paycohort.llm.batches import explode_indices
from paycohort.llm.vectors import as_matrix, normalize_rows, prepare_vectors
from paycohort.operators.ordering import add_running_totals, top_k
from paycohort.runtime import materialise

QUERY_BLOCK_ROWS = 2048

# Maps (shard points, shard edges, queries) to one row of candidate nodes per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index of embeddings (`vec_id`, `embedding`). `nodes` is a plain table that can be saved and reloaded.

    Each node is a distinct `vector` within its `shard`, with the `ids` that share it and its `edges`.

    Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null id are
    excluded from both candidates and queries. Rows are deduplicated by id. Shorter vectors are treated as
    zero-padded. Other columns are ignored. The result is empty if there are no candidates or no queries.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        shard_rows: int = 8192,
        degree: int = 32,
        width: int = 64,
        alpha: float = 1.2,
    ) -> GraphIndex:
        """Index all vectors in equal-sized shards of up to `shard_rows` rows.

        Vectors are range-partitioned by norm, so within a shard the inner product depends mostly on the
        angle, which the graph is built on. A beam search of size `width` finds each node's candidate edges,
        which are pruned to `degree`; a larger `alpha` prunes fewer.
        """
        vectors = prepare_vectors(embeddings).filter(F.col("vector").isNotNull())
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        # Treat norms within about 0.1% as equal, so that unit vectors are assigned to shards at random.
        keyed = vectors.withColumns(
            {"shortness": -F.round(F.log(norm), 3), "luck": F.xxhash64("id")}
        )
        ranked = add_running_totals(
            keyed, ["shortness", "luck", "id"], {"rows": F.lit(1)}
        )
        n_shards = F.ceil(F.col("overall_rows") / shard_rows)
        shard = F.floor(
            (F.col("running_rows") - 1) / F.ceil(F.col("overall_rows") / n_shards)
        ).cast("int")
        sharded = materialise(
            ranked.select(shard.alias("shard"), "running_rows", "id", "vector")
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard(rows.sort_by("running_rows"), degree, width, alpha)

        vector_type = vectors.schema["vector"].dataType.simpleString()
        schema = f"shard int, node int, ids array<long>, vector {vector_type}, edges array<int>"
        by_shard = sharded.repartitionById(_count_shards(sharded), "shard").groupBy(
            "shard"
        )
        return cls(materialise(by_shard.applyInArrow(build_shard, schema)))

    def search(self, queries: DataFrame, k: int, *, width: int = 128) -> DataFrame:
        """Find each query's `k` nearest neighbours, excluding its own id, by a beam search of size `width` per shard.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product of the original
        vectors in double precision. Ties are broken by the smaller id.
        """
        return self._nearest(
            queries, k, partial(_search_graph, width=max(width, k + 1))
        )

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact `k` nearest neighbours, in the same format as `search`."""
        return self._nearest(queries, k, _list_all_nodes)

    def recall(self, queries: DataFrame, k: int, **options) -> float | None:
        """Return the fraction of true neighbours that `search` finds (recall@k), or None if there are none."""
        hits = self.search(queries, k, **options).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined = self.brute_force(queries, k).join(hits, ["query_id", "vec_id"], "left")
        return joined.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, generate_candidates: _CandidateGenerator
    ) -> DataFrame:
        """Search each (shard, query block) cell independently and merge the results into a top `k` per query."""
        query_vectors = materialise(
            prepare_vectors(queries).filter(F.col("vector").isNotNull())
        )
        n_shards = _count_shards(self.nodes)
        n_blocks = max(-(-query_vectors.count() // QUERY_BLOCK_ROWS), 1)
        n_tasks = min(
            n_shards * n_blocks,
            4
            * int(query_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def replicate_to_cells(rows: DataFrame, replica_col: str, n_replicas: int):
            replicated = rows.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            cell = F.col("shard").cast("long") * n_blocks + F.col("block")
            assigned = replicated.withColumns(
                {"cell": cell, "task": (cell % n_tasks).cast("int")}
            )
            return assigned.repartitionById(n_tasks, "task").groupBy("task", "cell")

        def search_cell(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(nodes.sort_by("node"), block, k, generate_candidates)

        blocks = query_vectors.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        )
        cells = replicate_to_cells(self.nodes, "block", n_blocks).cogroup(
            replicate_to_cells(blocks, "shard", n_shards)
        )
        candidates = cells.applyInArrow(
            search_cell, "query_id long, vec_id long, score double"
        )
        ranked = top_k(candidates, k, [F.desc("score"), "vec_id"], ["query_id"])
        return ranked.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def _count_shards(rows: DataFrame) -> int:
    return (rows.agg(F.max("shard")).first()[0] or 0) + 1


def _build_shard(rows: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    points = as_matrix(rows["vector"])
    indices_by_vector: dict[bytes, list[int]] = {}
    for index, point in enumerate(points):
        indices_by_vector.setdefault(point.tobytes(), []).append(index)
    ids = rows["id"].to_numpy()
    distinct_indices = [indices[0] for indices in indices_by_vector.values()]
    edges = pruned_graph.build(
        normalize_rows(points[distinct_indices]).astype(np.float32),
        degree,
        width,
        alpha,
    )
    return pa.table(
        {
            "shard": rows["shard"].take(distinct_indices),
            "node": np.arange(len(distinct_indices), dtype=np.int32),
            "ids": [np.sort(ids[indices]) for indices in indices_by_vector.values()],
            "vector": rows["vector"].take(distinct_indices),
            "edges": list(edges),
        }
    )


def _search_graph(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    scaled = (points / np.abs(points).max()).astype(np.float32)
    return pruned_graph.search(
        scaled, edges, normalize_rows(queries).astype(np.float32), width
    )


def _list_all_nodes(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.broadcast_to(np.arange(len(edges)), (len(queries), len(points)))


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    """Rerank the candidate nodes by exact score and return the top `k` ids for each query."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(block):
        queries = as_matrix(block["vector"])
        points = as_matrix(nodes["vector"], queries.shape[1])
        queries = np.pad(queries, [(0, 0), (0, points.shape[1] - queries.shape[1])])
        edges = as_matrix(nodes["edges"]).astype(np.int32)
        id_lists = nodes["ids"].combine_chunks()
        all_ids = id_lists.values.to_numpy()
        id_offsets = id_lists.offsets.to_numpy()
        # Duplicate vectors tie, so only a node's smallest ids can rank. Keep k + 1, as one may be the query's own id.
        n_ids = np.minimum(np.diff(id_offsets), k + 1)
        query_ids = block["id"].to_numpy()

        for start in range(0, len(queries), pruned_graph.BATCH_POINTS):
            batch = slice(start, start + pruned_graph.BATCH_POINTS)
            for query_id, query, row in zip(
                query_ids[batch],
                queries[batch],
                generate_candidates(points, edges, queries[batch]),
            ):
                candidates = row[row < len(points)]
                node, offset = explode_indices(n_ids[candidates])
                ids = all_ids[id_offsets[candidates][node] + offset]
                scores = (points[candidates] * query).sum(axis=1)[node]
                top_indices = np.lexsort((ids, -scores))
                top_indices = top_indices[ids[top_indices] != query_id][:k]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
