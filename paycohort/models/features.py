"""Feature scaling and encoding for classification and clustering."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.operators.skew import broadcast_if_small
from paycohort.runtime import materialise, create_small_df, run_concurrently
from paycohort.schema import (
    DOUBLE,
    NUMERIC_FEATURES,
    SIZE_FEATURES,
    SPECIALTY,
    TEXT,
    struct,
)

log = logging.getLogger(__name__)

Z_COLUMNS = [f"z_{name}" for name in NUMERIC_FEATURES]

# Naming convention for encoded features, also used by stored forests.
NUMERIC_PREFIX = "num__"
SPECIALTY_PREFIX = "cat__specialty_"
POOLED = "infrequent"

MAX_INDICATORS = 100_000


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation per numeric feature. MLlib's scaler uses the sample estimate."""

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, profiles: DataFrame) -> Scaling:
        """Fit on non-null values. Constant features get their exact value and stddev 1 to avoid rounding noise."""
        moments_sql = "IF(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(double(min({0})), 1D))"
        row = profiles.selectExpr(*map(moments_sql.format, NUMERIC_FEATURES)).first()
        return cls(
            {
                name: (mean, stddev or 1.0)
                for name, (mean, stddev) in zip(NUMERIC_FEATURES, row, strict=True)
            }
        )

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Add a standardised `z_` column per feature. Nulls, and features with no values at fit time, become 0."""
        return profiles.withColumns(
            {
                f"z_{name}": F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
                for name, (mean, stddev) in self.moments.items()
            }
        )


@dataclass(frozen=True)
class Vocabulary:
    """Specialties seen in training. Each frequent one has its own one-hot indicator; rare ones share one."""

    seen: DataFrame
    frequent: list[str]
    n_rare: int

    @classmethod
    def fit(cls, profiles: DataFrame, min_frequency: int) -> Vocabulary:
        is_frequent = (F.count("*") >= min_frequency).alias("is_frequent")
        return cls.of(materialise(profiles.groupBy(SPECIALTY).agg(is_frequent)))

    @classmethod
    def of(cls, specialties: DataFrame) -> Vocabulary:
        """Build a vocabulary, collecting only frequent specialties because the number of rare ones is unbounded."""
        frequent = sorted(
            row[SPECIALTY]
            for row in specialties.filter("is_frequent").take(MAX_INDICATORS + 1)
        )
        if len(frequent) > MAX_INDICATORS:
            raise ValueError(
                f"more than {MAX_INDICATORS} specialties are frequent; raise min_frequency"
            )
        return cls(specialties, frequent, specialties.count() - len(frequent))

    @property
    def indicators(self) -> list[str]:
        return [
            SPECIALTY_PREFIX + name
            for name in self.frequent + [POOLED] * (self.n_rare > 0)
        ]

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Add `indicator`, the one-hot index of the row's specialty, or null for an unseen specialty."""
        frequent_index = (
            F.array_position(_string_array_literal(self.frequent), F.col(SPECIALTY)) - 1
        )
        index = (
            F.when(F.col("is_frequent"), frequent_index)
            .otherwise(len(self.frequent))
            .cast("int")
        )
        index_lookup = broadcast_if_small(
            self.seen.select(SPECIALTY, index.alias("indicator")),
            len(self.frequent) + self.n_rare,
        )
        return profiles.join(index_lookup, SPECIALTY, "left").select(
            *profiles.columns, "indicator"
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """The classifier's preprocessing, fitted on training rows only and then applied to any profiles."""

    scaling: Scaling
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, profiles: DataFrame, min_frequency: int = 20) -> FeatureEncoder:
        return cls(
            *run_concurrently(
                lambda: Scaling.fit(profiles),
                lambda: Vocabulary.fit(profiles, min_frequency),
            )
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [
            NUMERIC_PREFIX + name for name in NUMERIC_FEATURES
        ] + self.vocabulary.indicators

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Add the `z_` columns, `specialty_position`, `specialty_feature` and `features`.

        `features` is an MLlib vector with feature names in its metadata, stored as sparse when that is smaller.
        Values are rounded to single precision so that the summation order of the means cannot change a tree split.
        """
        indicators = self.vocabulary.indicators
        indicator = F.col("indicator")
        # Unseen specialties map to an extra last category, which OneHotEncoder drops (encodes as all zeros).
        category_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(indicators) + 1}
        }
        encoded = self.vocabulary.transform(self.scaling.transform(profiles)).select(
            "*",
            (indicator + len(Z_COLUMNS)).alias("specialty_position"),
            F.get(_string_array_literal(indicators), indicator).alias(
                "specialty_feature"
            ),
            F.coalesce(indicator, F.lit(len(indicators))).alias(
                "category", metadata=category_metadata
            ),
            array_to_vector(slice_numeric_features()).alias(
                "numeric", metadata=_build_numeric_metadata(Z_COLUMNS)
            ),
        )
        input_columns = ["numeric", "one_hot"] if indicators else ["numeric"]
        if indicators:
            encoded = (
                OneHotEncoder(inputCol="category", outputCol="one_hot")
                .fit(encoded)
                .transform(encoded)
            )
        assembled = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded)
        return assembled.withMetadata(
            "features", _build_numeric_metadata(self.names)
        ).drop("indicator", "category", *input_columns)

    def save(self, path: str) -> None:
        specialties = self.vocabulary.seen
        moments = [(name, *stats) for name, stats in self.scaling.moments.items()]
        scaling = create_small_df(
            specialties.sparkSession,
            moments,
            struct(feature=TEXT, mean=DOUBLE, deviation=DOUBLE),
        )
        scaling.coalesce(1).write.parquet(f"{path}/scaling")
        specialties.write.parquet(f"{path}/specialties")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        scaling_rows = spark.read.parquet(f"{path}/scaling").take(len(NUMERIC_FEATURES))
        moments = {row.feature: (row.mean, row.deviation) for row in scaling_rows}
        scaling = Scaling({name: moments[name] for name in NUMERIC_FEATURES})
        return cls(scaling, Vocabulary.of(spark.read.parquet(f"{path}/specialties")))


def with_cluster_features(
    profiles: DataFrame, scaling: Scaling | None = None
) -> DataFrame:
    """Add the `z_` columns used for clustering. `scaling` defaults to `fit_cluster_scaling(profiles)`.

    Counts and amounts are log1p-transformed first so that a few outlier HCPs do not form their own
    cluster. Nulls are treated as 0, as are values of -1 or less, for which log1p is undefined.
    """
    return (
        (scaling or fit_cluster_scaling(profiles))
        .transform(_log_transform(profiles))
        .select("profile.*", *Z_COLUMNS)
    )


def fit_cluster_scaling(profiles: DataFrame) -> Scaling:
    out_of_range = profiles.filter(F.least(*SIZE_FEATURES) <= -1)
    scaling, n_out_of_range = run_concurrently(
        lambda: Scaling.fit(_log_transform(profiles)), out_of_range.count
    )
    level = logging.WARNING if n_out_of_range else logging.INFO
    log.log(
        level,
        "%d profiles have a value of -1 or less, whose logarithm is taken as 0",
        n_out_of_range,
    )
    return scaling


def _log_transform(profiles: DataFrame) -> DataFrame:
    log_features = {
        name: F.coalesce(F.log1p(name), F.lit(0.0)) for name in SIZE_FEATURES
    }
    return (
        profiles.withColumn("profile", F.struct("*"))
        .withColumns(log_features)
        .fillna(0.0, NUMERIC_FEATURES)
    )


def slice_numeric_features() -> Column:
    """Return the scaled numeric features that form the start of the encoded feature vector."""
    return F.array(*Z_COLUMNS).cast("array<float>")


def unscaled_feature(name: str) -> Column:
    """Return the unscaled column for an encoded feature name, with nulls replaced by 0."""
    if name.startswith(SPECIALTY_PREFIX):
        return (
            F.col(SPECIALTY)
            .eqNullSafe(name.removeprefix(SPECIALTY_PREFIX))
            .cast("double")
        )
    if (
        name.startswith(NUMERIC_PREFIX)
        and (column := name.removeprefix(NUMERIC_PREFIX)) in NUMERIC_FEATURES
    ):
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    raise ValueError(f"profiles have no feature {name!r}")


def _build_numeric_metadata(names: list[str]) -> dict:
    """Build MLlib vector metadata that names each feature and marks it as continuous."""
    attributes = [{"idx": index, "name": name} for index, name in enumerate(names)]
    return {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}}


def _string_array_literal(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
