"""Compute link counts and connected components from overlapping candidate groups without materialising pairs.

Items are compared in cells (block pairs) of bounded size. Each cell emits a link count and the smallest
connected id per item, so its output scales with items rather than pairs. Near-duplicates close to the
centre of an oversized group skip pairwise comparison, as the triangle inequality guarantees they are linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm.batches import explode_indices, runs, align_batches_to_groups
from paycohort.operators.skew import add_salted_group_aggregates, salted_join_min
from paycohort.runtime import materialise_and_coalesce, materialise_with_count

MATRIX_COLUMNS = 2048
N_PIVOTS = 5


class Similarity(Protocol):
    """A predicate that links items whose payloads are within a distance threshold. The distance must be a metric."""

    def linked(self, payloads: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Return the boolean adjacency matrix between the `left` and `right` slices of `payloads`."""

    def central(self, payloads: pa.Array, founders: pa.Array) -> np.ndarray:
        """Return a mask of payloads within half the threshold of the consensus of the pivots (`founders`)."""


def annotate_exact_duplicates(items: DataFrame) -> DataFrame:
    """Add the minimum id (`original`) and row count (`copies`) of each item's `digest` group."""
    return materialise_and_coalesce(
        add_salted_group_aggregates(
            items, "digest", "id", original=F.min("id"), copies=F.count("*")
        )
    )


def compare_within_groups(
    seats: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare items within each group and return rows of `id`, `n_links` and a `root` connected to that id.

    `seats` holds group memberships: one row per `id` and `group`, where `load` is the item's fraction of a block.
    `items` has `id`, `copies` and `payload`. Both are read multiple times. Each link is counted once:
    in the clique if both items belong to the same one, otherwise in the first group they share.
    """
    cliques = _find_cliques(seats, items, similarity)
    if cliques is None:
        seats = seats.withColumn("clique", F.lit(None).cast("long"))
    else:
        seats = materialise_and_coalesce(
            seats.join(
                cliques.select("id", F.col("root").alias("clique")), "id", "left"
            )
        )
    cells = (
        _cells(seats, items).repartition("cell").sortWithinPartitions("cell", "side")
    )
    link_stats = cells.mapInArrow(
        partial(_compare_cells, similarity=similarity),
        "id long, n_links long, root long",
    )
    return materialise_and_coalesce(
        link_stats if cliques is None else link_stats.unionByName(cliques)
    )


def summarize_links(annotated_items: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return the link count and component root for each `id` from `annotate_exact_duplicates`.

    `n_links` includes exact duplicates, and `root` is the smallest id in the connected component.
    """
    counts = link_stats.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    summary = materialise_and_coalesce(
        counts.join(connected_components(link_stats), "id", "left")
    )
    lookup = summary.select(
        F.col("id").alias("original"), F.struct("n_links", "root").alias("found")
    )
    return salted_join_min(
        annotated_items.select("id", "original", "copies"), lookup, "original", "id"
    ).select(
        "id",
        (F.coalesce("found.n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("found.root", "original").alias("root"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from an `id` to a smaller `root`.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014).
    """
    edges = materialise_and_coalesce(
        edges.filter("root < id").select("id", "root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialise_and_coalesce(
            _merge_roots(materialise_and_coalesce(compress_paths(edges)))
        )
    return edges


def compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that node's own smallest root, if it has one."""
    next_hops = edges.select(F.col("id").alias("root"), F.col("root").alias("next"))
    return (
        salted_join_min(edges, next_hops, "root", "id")
        .select("id", F.coalesce("next", "root").alias("root"))
        .distinct()
    )


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest connected id for each of `ids`, given edges between indices `left` and `right`."""
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parent, ids)
    return min_ids[parent]


def count_intersections(
    values: np.ndarray, lengths: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return pairwise intersection sizes between the `left` and `right` slices of the sets flattened in `values`."""
    order = np.argsort(values)
    values = values[order]
    set_indices = explode_indices(lengths)[0][order]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = values[1:] == values[:-1]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(lengths[left]), len(lengths[right])))
    for chunk in runs(columns // MATRIX_COLUMNS):
        chunk_columns = columns[chunk] % MATRIX_COLUMNS
        incidence = np.zeros((len(lengths), chunk_columns[-1] + 1), np.float32)
        incidence[set_indices[chunk], chunk_columns] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _find_cliques(
    seats: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame | None:
    """Return link stats for items central to their highest-load group, or None if every group fits in one block."""
    oversized, n_oversized = materialise_with_count(
        seats.groupBy("group").agg(F.sum("load").alias("weight")).filter("weight > 1")
    )
    if not n_oversized:
        return None
    oversized_memberships = salted_join_min(seats, oversized, "group", "id").filter(
        "weight > 1"
    )
    largest_group = oversized_memberships.groupBy("id").agg(
        F.max_by("group", F.struct("weight", "group")).alias("group")
    )
    pivots = F.array(
        *(
            F.min_by("payload", F.xxhash64(F.lit(seed), "id"))
            for seed in range(N_PIVOTS)
        )
    )
    members = add_salted_group_aggregates(
        materialise_and_coalesce(items.join(largest_group, "id")),
        "group",
        "id",
        founders=pivots,
    )
    central_items = members.mapInArrow(
        partial(_filter_central_items, similarity=similarity),
        "id long, copies long, group long",
    )
    cliques = add_salted_group_aggregates(
        materialise_and_coalesce(central_items),
        "group",
        "id",
        root=F.min("id"),
        size=F.sum("copies"),
    )
    return materialise_and_coalesce(
        cliques.select("id", (F.col("size") - F.col("copies")).alias("n_links"), "root")
    )


def _cells(seats: DataFrame, items: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and replicate each item to every cell that includes its block.

    A cell pairs a block with another block or with itself. The group's largest clique (its core) gets
    separate blocks, which only need to be compared with non-core blocks.
    """
    clique_stats = seats.groupBy("group", "clique").agg(
        F.count("*").alias("n_seats"), F.sum("load").alias("load")
    )
    group_stats = clique_stats.groupBy("group").agg(
        F.max(
            F.when(F.isnotnull("clique"), F.struct("n_seats", "load", "clique"))
        ).alias("core"),
        F.sum("n_seats").alias("n_seats"),
        F.sum("load").alias("load"),
    )
    core_load = F.coalesce("core.load", F.lit(0.0))
    n_non_core_blocks = F.greatest(F.ceil(F.col("load") - core_load), F.lit(1))
    layout = F.struct(
        F.col("core.clique").alias("core"),
        F.ceil(core_load).alias("n_core"),
        n_non_core_blocks.alias("n_rest"),
    )
    layouts = materialise_and_coalesce(
        group_stats.filter("n_seats > coalesce(core.n_seats, 1)").select(
            "group", layout.alias("layout")
        )
    )
    memberships_by_id = (
        salted_join_min(seats, layouts, "group", "id")
        .filter(F.isnotnull("layout"))
        .groupBy("id", "clique")
        .agg(F.collect_list(F.struct("group", "layout.*")).alias("seats"))
    )

    in_core = F.col("clique") == F.col("core")
    block = F.col("block")
    other_block = F.col("other")
    core_block = F.col("n_rest") + F.pmod(F.xxhash64("id"), "n_core")
    non_core_block = F.pmod(F.xxhash64("id"), "n_rest")
    n_paired_blocks = F.col("n_rest") + F.when(in_core, 0).otherwise(F.col("n_core"))
    return (
        items.join(memberships_by_id, "id")
        .select(
            "id",
            "copies",
            "clique",
            "payload",
            F.col("seats.group").alias("groups"),
            F.inline("seats"),
        )
        .withColumn("block", F.when(in_core, core_block).otherwise(non_core_block))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("cell"),
            F.signum(block - other_block).cast("byte").alias("side"),
            F.filter("groups", lambda group: group < F.col("group")).alias("earlier"),
            F.coalesce("clique", "id").alias("clique"),
            "id",
            "copies",
            "payload",
        )
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Point each id, and all of its roots, at its smallest root."""
    with_min_root = add_salted_group_aggregates(
        edges, "id", "root", least=F.min("root")
    )
    source_id = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return with_min_root.select(
        source_id.alias("id"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "id")).alias("has_root", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return nodes.filter("has_root = 1 AND degree > 1").count() == 0


def _filter_central_items(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (batch[run] for run in runs(batch["group"].to_numpy())):
            is_central = similarity.central(
                group["payload"], group["founders"][0].values
            )
            yield group.select(["id", "copies", "group"]).filter(is_central)


def _compare_cells(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "cell"):
        link_stats = np.hstack(
            [
                _count_cell_links(batch[run], similarity)
                for run in runs(batch["cell"].to_numpy())
            ]
        )
        yield pa.record_batch(list(link_stats), ["id", "n_links", "root"])


def _count_cell_links(cell: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    """Return the ids, link counts and roots for one cell. `side` is -1 or 1, or 0 for a block paired with itself."""
    ids, copies, clique, side = (
        cell[name].to_numpy() for name in ("id", "copies", "clique", "side")
    )
    left = slice(0, int((side <= 0).sum()))
    right = slice(int((side < 0).sum()), len(ids))
    adjacency = similarity.linked(cell["payload"], left, right)
    rows, columns = np.divmod(np.flatnonzero(adjacency), max(adjacency.shape[1], 1))
    in_upper_triangle = rows < columns + right.start
    src = rows[in_upper_triangle]
    dst = columns[in_upper_triangle] + right.start
    if not len(src):
        return np.empty((3, 0), np.int64)
    roots = find_component_roots(ids, src, dst)

    is_new = (clique[src] != clique[dst]) & ~_share_earlier_group(
        cell["earlier"], src, dst
    )
    src, dst = src[is_new], dst[is_new]
    counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    return np.stack([ids, counts.astype(np.int64), roots])[:, counts > 0]


def _share_earlier_group(
    earlier_groups: pa.ListArray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the (`src`, `dst`) index pairs whose items share an earlier group."""
    is_linked = np.zeros(len(earlier_groups), bool)
    is_linked[src] = is_linked[dst] = True
    groups = earlier_groups.filter(is_linked)
    filtered_idx = np.cumsum(is_linked) - 1
    n_shared = count_intersections(
        groups.flatten().to_numpy(),
        groups.value_lengths().to_numpy(),
        slice(None),
        slice(None),
    )
    return n_shared[filtered_idx[src], filtered_idx[dst]] > 0
