"""One catalogue of tyres from the offers of all shops.

Offers are of one tyre when they share an article number, or brand and part
number, also by way of other offers. Offers without an article number thus find
their tyre through another shop's offer, or the same shop's on another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.components import connected_components
from tidepool.plans.catalog import clean_offers_of, load_offer_lines, parse_offers_by_shop
from tidepool.plans.prices import load_offer_captures
from tidepool.session import materialize, scratch_path


def _values(column: str) -> Column:
    """The different values of a column that are not blank, in order."""
    filled = F.trim(column) != ""
    return F.array_sort(F.collect_set(F.when(filled, F.col(column)))).alias(f"{column}s")


def tyres_of(offers: DataFrame) -> DataFrame:
    """One row per tyre of the cleaned ``offers``: its smallest brand and part number, and all different article
    numbers, sizes, products and shops."""
    rows = materialize(offers.select("shop", "brand", "id", "ean", "size", "product").distinct(), "tyre-offers")
    # The length keeps brand and part number apart, the first letter both kinds of nodes.
    part = F.concat(F.lit("p"), F.length("brand"), F.lit(":"), "brand", "id")
    links = rows.where(F.trim("ean") != "").select(part.alias("src"), F.concat(F.lit("e"), "ean").alias("dst")).distinct()
    groups = connected_components(links).select(F.col("node").alias("part"), "component")
    found = rows.withColumn("part", part).join(groups, "part", "left").withColumn("tyre", F.coalesce("component", "part"))
    return found.groupBy("tyre").agg(
        F.min(F.struct("brand", "id")).alias("name"), *(_values(c) for c in ("ean", "size", "product", "shop"))
    ).select("name.*", "eans", "sizes", "products", "shops")


def tyre_catalogue_job_of(lines: DataFrame, target: str) -> DataFrame:
    """Clean the offers in ``lines`` (``shop``, ``line``), write lines that are not one JSON object to ``target/rejects``
    and the catalogue to ``target/tyres``; returns what was written."""
    parsed = materialize(parse_offers_by_shop(lines), "parsed-offers")
    parsed.where(~F.col("ok")).select("shop", "line").write.mode("errorifexists").parquet(f"{target}/rejects")
    tyres_of(clean_offers_of(parsed)).write.mode("errorifexists").parquet(f"{target}/tyres")
    return lines.sparkSession.read.parquet(f"{target}/tyres")


def tyre_catalogue_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The tyre catalogue over single offers and daily captures."""
    lines = load_offer_lines(spark, root).select("shop", "line").unionByName(load_offer_captures(spark, root).select("shop", "line"))
    return tyre_catalogue_job_of(lines, target or scratch_path(spark, "tyre_catalogue_job"))
