"""Exact summary statistics, histograms and density curves of amounts and of payments per HCP.

All are computed from a frequency table, (`value`, `n`). Amounts repeat often, so a single
aggregation over the payments produces a much smaller table for all later steps.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import ratio
from paycohort.operators.frames import scalar_aggregate
from paycohort.operators.ordering import (
    add_cumulative_counts,
    quantile,
    add_running_totals,
)
from paycohort.operators.tallies import n_rows
from paycohort.runtime import materialise
from paycohort.schema import AMOUNT, HCP_ID

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
CLIP_QUANTILE = 0.99
MIN_DENSITY = 1e-15
_SQRT_TWO_PI = math.sqrt(2 * math.pi)


def compute_amount_frequencies(payments: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null amount in typed payments."""
    return (
        payments.groupBy(F.col(AMOUNT).alias("value"))
        .agg(F.count(AMOUNT).alias("n"))
        .filter("n > 0")
    )


def compute_engagement_frequencies(payments: DataFrame) -> DataFrame:
    """Count HCPs by their number of payments."""
    per_hcp = (
        payments.filter(F.col(HCP_ID).isNotNull())
        .groupBy(HCP_ID)
        .agg(n_rows(payments).cast("double").alias("value"))
    )
    return per_hcp.groupBy("value").agg(F.count("*").alias("n"))


def describe_amounts(frequencies: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max, exact quantiles and bias-corrected skewness."""
    value, weight = F.col("value"), F.col("n")
    cumulative = add_running_totals(
        frequencies, ["value"], {"n": weight, "sum": value * weight}
    )
    mean = F.col("overall_sum") / F.col("overall_n")
    count = F.sum(weight).cast("double")
    variance, third_moment = (
        F.sum(weight * F.pow(value - mean, power)) / count for power in (2, 3)
    )
    is_constant = F.min(value) == F.max(value)
    stddev = F.sqrt(variance * count / (count - 1))
    skewness = (
        F.try_divide(third_moment, F.pow(variance, 1.5))
        * F.sqrt(count * (count - 1))
        / (count - 2)
    )
    return cumulative.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("n_amounts"),
        F.max(mean).alias("mean_amount"),
        F.when(count > 1, F.when(is_constant, 0.0).otherwise(stddev)).alias(
            "stddev_amount"
        ),
        F.min(value).alias("min_amount"),
        *(quantile(level).alias(name) for name, level in QUANTILES.items()),
        F.max(value).alias("max_amount"),
        F.when(count > 2, F.when(is_constant, 0.0).otherwise(skewness)).alias(
            "skewness"
        ),
    )


def describe_engagement(frequencies: DataFrame) -> DataFrame:
    """Compute the number of HCPs and the mean, exact median and maximum of their payment counts."""
    return add_cumulative_counts(frequencies).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_hcps"),
        ratio(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("mean_payments"),
        quantile(0.5).alias("median_payments"),
        F.max("value").cast("long").alias("max_payments"),
    )


def clip_to_quantile(
    value: Column, frequencies: DataFrame, level: float = CLIP_QUANTILE
) -> Column:
    """Cap `value` at the exact `level` quantile of the frequency table, preserving nulls."""
    return F.when(
        value.isNotNull(),
        F.least(
            value, scalar_aggregate(add_cumulative_counts(frequencies), quantile(level))
        ),
    )


def build_amount_histograms(frequencies: DataFrame, n_bins: int = 50) -> DataFrame:
    """Build histograms of raw amounts, amounts capped at the 99th percentile, and ln(1 + amount)."""
    frequencies = materialise(frequencies)
    value = F.col("value")
    scales = {
        "raw": value,
        "clipped": clip_to_quantile(value, frequencies),
        "log": F.log1p(value),
    }
    return build_histograms(
        _apply_scales(frequencies, scales), n_bins
    ).withColumnRenamed("n", "n_payments")


def build_engagement_histogram(frequencies: DataFrame, n_bins: int = 50) -> DataFrame:
    """Build a histogram of HCPs by their number of payments, capped at the 99th percentile."""
    frequencies = materialise(frequencies)
    clipped = _apply_scales(
        frequencies, {"clipped": clip_to_quantile(F.col("value"), frequencies)}
    )
    return (
        build_histograms(clipped, n_bins).withColumnRenamed("n", "n_hcps").drop("scale")
    )


def estimate_amount_density(frequencies: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute Gaussian kernel density estimates of raw amounts and of ln(1 + amount)."""
    return estimate_densities(
        _apply_scales(frequencies, {"raw": F.col("value"), "log": F.log1p("value")}),
        n_points,
    )


def _apply_scales(frequencies: DataFrame, scales: Mapping[str, Column]) -> DataFrame:
    """Apply each named scale to the frequency table and unpivot to (`scale`, `value`, `n`)."""
    wide = frequencies.select(
        "n", *(value.alias(name) for name, value in scales.items())
    )
    return materialise(
        wide.unpivot("n", list(scales), "scale", "value").filter(
            F.col("value").isNotNull()
        )
    )


def build_histograms(scaled: DataFrame, n_bins: int) -> DataFrame:
    """Count values in equal-width bins from each scale's minimum to its maximum, including empty bins."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = scaled.groupBy("scale").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    width = (high - low) / n_bins

    def bin_edge(index: Column) -> Column:
        return low + index * width

    # Floating-point division can be off by one near a bin edge, so correct the index against the output edges.
    approx_index = F.floor(F.try_divide(value - low, width))
    index = (
        approx_index
        - (value < bin_edge(approx_index)).cast("int")
        + (value >= bin_edge(approx_index + 1)).cast("int")
    )
    counts = (
        _join_scale_stats(scaled, ranges)
        .groupBy("scale", F.least(index + 1, F.lit(n_bins)).cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    bin_number = F.col("bin")
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
    histograms = all_bins.join(counts, ["scale", "bin"], "left").orderBy("scale", "bin")
    return histograms.select(
        "scale",
        "bin",
        bin_edge(bin_number - 1).alias("lower_edge"),
        F.when(bin_number == n_bins, high)
        .otherwise(bin_edge(bin_number))
        .alias("upper_edge"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def estimate_densities(scaled: DataFrame, n_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate per scale at evenly spaced points, using Scott's bandwidth.

    Each value is exploded only to the grid points that it can affect in double precision.
    """
    grids = materialise(_build_density_grids(scaled, n_points))
    value, low, step, bandwidth, point = map(
        F.col, ("value", "low", "step", "bandwidth", "point")
    )
    x = F.when(point == n_points, F.col("high")).otherwise(low + (point - 1) * step)
    kernel_peak = 1 / (bandwidth * _SQRT_TWO_PI)

    tolerance = MIN_DENSITY * 1e-16
    cutoff_radius = bandwidth * F.sqrt(
        2 * F.greatest(F.log(kernel_peak) - math.log(tolerance), F.lit(0.0))
    )
    first_point = F.greatest(
        F.floor((value - cutoff_radius - low) / step) + 1, F.lit(1)
    ).cast("int")
    last_point = F.least(
        F.ceil((value + cutoff_radius - low) / step) + 1, F.lit(n_points)
    ).cast("int")
    kernel_sums = (
        _join_scale_stats(scaled, grids)
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .groupBy("scale", "point")
        .agg(
            F.sum(F.col("n") * F.exp(-0.5 * F.pow((x - value) / bandwidth, 2))).alias(
                "mass"
            )
        )
    )
    density = kernel_peak * F.col("mass") / F.col("n_values")
    all_points = grids.withColumn(
        "point", F.explode(F.sequence(F.lit(1), F.lit(n_points)))
    )
    curves = all_points.join(kernel_sums, ["scale", "point"], "left").orderBy(
        "scale", "point"
    )
    return curves.select(
        "scale",
        "point",
        x.alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _build_density_grids(scaled: DataFrame, n_points: int) -> DataFrame:
    """Compute the range, grid spacing and bandwidth of each scale with at least two distinct values."""
    value = F.col("value")
    weight = F.col("n")
    count = F.sum("n")
    means = scaled.groupBy("scale").agg((F.sum(value * weight) / count).alias("mean"))
    stddev = F.sqrt(ratio(F.sum(weight * F.pow(value - F.col("mean"), 2)), count - 1))
    return (
        _join_scale_stats(scaled, means)
        .groupBy("scale")
        .agg(
            count.alias("n_values"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            ((F.max(value) - F.min(value)) / (n_points - 1)).alias("step"),
            (stddev * F.pow(count, -0.2)).alias("bandwidth"),
        )
        .filter("low < high")
    )


def _join_scale_stats(scaled: DataFrame, scale_stats: DataFrame) -> DataFrame:
    """Broadcast join a table with one row per scale. The scales are hard-coded, so it is always small."""
    return scaled.join(F.broadcast(scale_stats), "scale")
