"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to a new versioned directory under the table path and becomes visible once its commit marker
exists. Readers see the previous version until then, so a job can read the table it is overwriting.
Nothing is ever deleted; `Table.superseded` lists the directories that are safe to clean up.
Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from paycohort.runtime import map_concurrently, new_shared_path, get_state_partitions
from paycohort.schema import INT, REMOVED, YEAR, check_schema
from paycohort.sources.files import create, exists, glob_paths

log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"
_BUCKET_COUNT = "_BUCKETS_"
_BUCKET = "key_bucket"


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: a snapshot of a table or some of its buckets, or a patch on earlier versions."""

    number: int
    is_whole: bool
    label: str
    path: str


class Table:
    """A versioned table in which each write is a full snapshot."""

    partition_columns: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for marker in glob_paths(self.spark, self.path, f"v*.*.*.*/{_FINISHED}"):
            version_dir = marker.removesuffix(f"/{_FINISHED}")
            number, kind, _, label = version_dir.rpartition("/v")[2].split(".", 3)
            committed.append(Version(int(number), kind == "whole", label, version_dir))
        return sorted(committed)

    def exists(self) -> bool:
        return bool(self.versions())

    def is_at(self, label: str) -> bool:
        """Return whether the latest version has the given label."""
        return [version.label for version in self.versions()[-1:]] == [label]

    def live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent patches."""
        versions = self.versions()
        start = max(
            (index for index, version in enumerate(versions) if version.is_whole),
            default=0,
        )
        return versions[start:]

    def superseded(self) -> list[str]:
        """Return the version directories that are no longer needed to read the table."""
        live = self.live_versions()
        return [version.path for version in self.versions() if version not in live]

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return versions[-1]

    def read(self) -> DataFrame:
        """Read the latest snapshot and validate it against the declared schema, if any."""
        latest = self.latest()
        if not latest.is_whole:
            raise ValueError(
                f"{self.path} has patches, so it must be read as a yearly or a keyed table"
            )
        df = self.spark.read.parquet(latest.path)
        if self.schema is not None:
            check_schema(self.path, df.schema, self.schema)
        return df

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the new version."""
        return self._scan(self._write(df, "whole", label), df.schema)

    def publish(
        self, write_fn: Callable[[str], None], kind: str = "whole", label: str = "all"
    ) -> str:
        """Call `write_fn` on a new version directory, commit the version and return its path."""
        number = max((version.number for version in self.versions()), default=0) + 1
        # The random token avoids colliding with a directory left by an interrupted write.
        path = f"{self.path}/v{number:06d}.{kind}.{uuid.uuid4().hex[:8]}.{label}"
        write_fn(path)
        create(self.spark, f"{path}/{_FINISHED}")
        log.info("wrote %s", path)
        return path

    def _write(self, df: DataFrame, kind: str, label: str) -> str:
        return self.publish(
            df.write.partitionBy(*self.partition_columns).parquet, kind, label
        )

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)


class YearlyTable(Table):
    """A table partitioned by program year that supports overwriting individual partitions."""

    partition_columns = (YEAR,)

    def replace_years(self, df: DataFrame, years: Sequence[int]) -> DataFrame:
        """Overwrite the partitions for `years` from `df`, leaving other partitions untouched."""
        self._write(
            df.filter(F.col(YEAR).isin(*years)), "patch", "_".join(map(str, years))
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the current rows. Declared columns missing from the files are dropped, not filled with nulls."""
        base, *patches = self.live_versions() or [self.latest()]
        df = self._scan(base.path, self.schema)
        if files := df.inputFiles():
            df = df.drop(
                *set(df.columns)
                - {YEAR, *self.spark.read.parquet(unquote(files[0])).columns}
            )
        for patch in patches:
            is_replaced = F.col(YEAR).isin(*map(int, patch.label.split("_")))
            df = df.filter(F.col(YEAR).isNull() | ~is_replaced).unionByName(
                self._scan(patch.path, self.schema)
            )
        return df


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports batched upserts and deletes.

    Keys are hashed into buckets, with the bucket count fixed by `get_state_partitions` on the first write.
    Each batch writes only its own rows as a patch, and reads merge each bucket's patches with its base
    data. Each bucket is compacted independently once `compact_after` batches have modified it.
    """

    partition_columns = (_BUCKET,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key, self.compact_after = key, compact_after
        self._stored_schema = StructType(
            [*schema, StructField(REMOVED, BooleanType()), StructField(_BUCKET, INT)]
        )
        self._buckets_of: dict[Version, set[int]] = {}

    @cached_property
    def n_buckets(self) -> int:
        count_markers = glob_paths(self.spark, self.path, f"{_BUCKET_COUNT}*")
        return (
            int(count_markers[0].rpartition("_")[2])
            if count_markers
            else get_state_partitions(self.spark)
        )

    def batches(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [version.label for version in self.versions() if not version.is_whole]

    def batch(self, label: str) -> DataFrame:
        """Read the rows written by the batch with the given label."""
        path = next(
            version.path
            for version in self.versions()
            if not version.is_whole and version.label == label
        )
        return self._scan(path, self.schema)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert a batch with one row per key, skipping it if `label` has already been committed.

        A row with the optional `removed` column set to true is a tombstone that deletes its key.
        """
        if label in self.batches():
            return
        if not exists(
            self.spark, count_marker := f"{self.path}/{_BUCKET_COUNT}{self.n_buckets}"
        ):
            create(self.spark, count_marker)
        self._write(self._in_buckets(df), "patch", label or "unnamed")
        version_counts = Counter(
            bucket for buckets in self._layers().values() for bucket in buckets
        )
        if buckets_to_compact := [
            bucket
            for bucket, count in version_counts.items()
            if count > self.compact_after
        ]:
            self.publish(lambda path: self._fold(buckets_to_compact, path))

    def live_versions(self) -> list[Version]:
        """Return the versions still used by any bucket, plus the latest batch, which a restart may need."""
        return sorted(
            {
                *self._layers(),
                *[version for version in self.versions() if not version.is_whole][-1:],
            }
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows in `buckets` (all by default). The result is empty before the first batch."""
        base_dfs, patch_dfs, seen_buckets = [], [], set()
        for version, live_buckets in self._layers().items():
            live_buckets = (
                live_buckets if buckets is None else live_buckets.intersection(buckets)
            )
            for dfs, bucket_ids in (
                (base_dfs, live_buckets - seen_buckets),
                (patch_dfs, live_buckets & seen_buckets),
            ):
                if bucket_ids:
                    df = self._scan(version.path, self._stored_schema).withColumn(
                        "_version", F.lit(version.number)
                    )
                    dfs.append(
                        df.filter(f"{_BUCKET} IN ({', '.join(map(str, bucket_ids))})")
                    )
            seen_buckets |= live_buckets
        if not base_dfs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = reduce(DataFrame.unionByName, base_dfs)
        if patch_dfs:
            updates_df = reduce(DataFrame.unionByName, patch_dfs)
            version_rank = F.row_number().over(
                Window.partitionBy(self.key).orderBy(F.desc("_version"))
            )
            latest_df = (
                updates_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
            df = df.join(
                updates_df.select(self.key), self.key, "left_anti"
            ).unionByName(latest_df)
        return df.filter(~F.col(REMOVED).eqNullSafe(True)).select(*self.schema.names)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of only the buckets that the given keys hash to."""
        return self.read(
            keys_df.agg(F.collect_set(self._bucket())).first()[0]
            if self.exists()
            else ()
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.key).cast(self.schema[self.key].dataType)),
            F.lit(self.n_buckets),
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Bucket and sort rows by key. Spark partitions by the same hash, giving one task and file per bucket."""
        bucketed_df = df.repartition(self.n_buckets, self.key).withColumn(
            _BUCKET, self._bucket()
        )
        return bucketed_df.sortWithinPartitions(_BUCKET, self.key)

    def _fold(self, buckets: Collection[int], path: str) -> None:
        self._in_buckets(self.read(buckets)).write.partitionBy(_BUCKET).parquet(path)
        # Write markers so that buckets left empty by compaction still have a partition directory.
        for bucket in buckets:
            create(self.spark, f"{path}/{_BUCKET}={bucket}/_FOLDED")

    def _layers(self) -> dict[Version, set[int]]:
        """Map versions, oldest first, to their buckets that no later snapshot supersedes."""
        buckets_by_version, compacted = {}, set()
        for version in reversed(self.versions()):
            if version not in self._buckets_of:
                bucket_dirs = glob_paths(self.spark, version.path, f"{_BUCKET}=*")
                self._buckets_of[version] = {
                    int(bucket_dir.rpartition("=")[2]) for bucket_dir in bucket_dirs
                }
            if live_buckets := self._buckets_of[version] - compacted:
                buckets_by_version[version] = live_buckets
            if (
                version.is_whole
                and len(compacted := compacted | live_buckets) == self.n_buckets
            ):
                break
        return dict(reversed(buckets_by_version.items()))


class Warehouse:
    """The root directory for a job's tables. Defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def yearly_table(self, name: str, schema: StructType) -> YearlyTable:
        return YearlyTable(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, schema: StructType, key: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently so that small ones do not leave the cluster idle."""
        written_dfs = map_concurrently(
            lambda name: self.replace(name, builders[name]()), builders
        )
        return dict(zip(builders, written_dfs, strict=True))

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a step's metrics and write them to a JSON file under `reports/<name>` in the warehouse."""
        log.info("%s: %s", name, metrics)
        now = datetime.now(UTC)
        line = json.dumps({"reported_at": now.isoformat(), **metrics})
        create(
            self.spark,
            self.path(f"reports/{name}/{now:%Y%m%dT%H%M%S%f}.json"),
            line + "\n",
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
