"""Helpers for building small corpora and brute-force reference results. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paycohort.runtime import create_small_df

DOCS_SCHEMA = "doc_id long, source string, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """id row size words shard epoch position host page known node group root original copies digest vector
    kept score rank licences secrets expected_grade segments level start length ids part _salt _place""".split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def random_words(seed: object, n: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdghklmnprstvéaiou", k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def random_text(seed: object, n: int) -> str:
    return " ".join(random_words(seed, n))


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}
    degree = Counter()

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        degree.update(edge)
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: (degree[node], find_root(node)) for node in parent}
