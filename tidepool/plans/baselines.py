"""Expected signal values, derived from the recorded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.sensors import (
    N_SIGNALS, baseline_lookup, load_baselines, load_lines, signal_fields_of, signal_readings_of,
)
from tidepool.session import materialize, scratch_path


def medians_of(values: DataFrame, key: str, value: str, slices: int = 200) -> DataFrame:
    """``(key, n, median)``: the exact median of ``value`` for each of a few keys.

    Equal values are counted together. Approximate quantiles then cut each key's
    values into slices; running totals over the slices show which of them hold
    the middle, and only those are put in order."""
    counts = materialize(values.groupBy(key, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    points = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    cuts = counts.groupBy(key).agg(F.percentile_approx("value", points, 10_000).alias("cuts"))
    sliced = counts.join(cuts, key).select(
        key, "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("slice"))
    sizes = sliced.groupBy(key, "slice").agg(F.sum("n").alias("size"))
    so_far = Window.partitionBy(key).orderBy("slice")
    totals = sizes.select(
        key, "slice", (F.sum("size").over(so_far) - F.col("size")).alias("before"), F.col("size"),
        F.sum("size").over(Window.partitionBy(key)).alias("total"))
    # The middle position, or the two middle ones, counted from 1.
    left, right = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = totals.where((F.col("before") < right) & (F.col("before") + F.col("size") >= left))
    in_slice = Window.partitionBy(key, "slice").orderBy("value")
    ends = sliced.join(middle, [key, "slice"]).withColumn("upto", F.col("before") + F.sum("n").over(in_slice))
    holds = lambda position: (F.col("upto") - F.col("n") < position) & (F.col("upto") >= position)
    return ends.groupBy(key).agg(
        F.max("total").alias("n"),
        ((F.max(F.when(holds(left), F.col("value"))) + F.max(F.when(holds(right), F.col("value")))) / 2).alias("median"))


def signal_baselines_of(lines: DataFrame, baselines: DataFrame) -> DataFrame:
    """For each signal: its numeric readings over distinct lines, their median, and the present baseline."""
    distinct = lines.groupBy("line").agg(F.min("received_at").alias("received_at"))
    readings = signal_readings_of(signal_fields_of(distinct)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    signals = lines.sparkSession.range(1, N_SIGNALS + 1).select(F.col("id").cast("int").alias("signal"))
    found = signals.join(medians_of(readings, "signal", "value"), "signal", "left").join(
        baseline_lookup(baselines), "signal", "left")
    return found.select("signal", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                        F.col("median").alias("expected"), "baseline")


def signal_baseline_job_of(lines: DataFrame, baselines: DataFrame, target: str) -> DataFrame:
    """Write ``target/baselines``, a table that can replace ``baselines``; signals without
    readings keep their present value. Returns the comparison of both."""
    derived = materialize(signal_baselines_of(lines, baselines))
    replacement = derived.select("signal", F.coalesce("expected", "baseline").alias("baseline"))
    replacement.where(F.col("baseline").isNotNull()).write.mode("errorifexists").parquet(f"{target}/baselines")
    return derived


def signal_baseline_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each signal's expected value from the recorded readings, beside its present baseline."""
    target = target or scratch_path(spark, "signal_baseline_job")
    return signal_baseline_job_of(load_lines(spark, root), load_baselines(spark, root), target)
