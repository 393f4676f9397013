"""Offer prices over time, from shop offers captured once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.catalog import clean_offers_of, parse_offers_by_shop
from tidepool.session import materialize, scratch_path
from tidepool.sources.tables import read_table

DAY = ("capture_date",)
PRICE_TYPE = "decimal(12,2)"


def load_offer_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_captures")


def price_history_of(offers: DataFrame) -> DataFrame:
    """One row per period in which an offer (shop and id) kept its price.

    An offer's price on a day is its lowest that day; days without a price
    neither end a period nor count. Prices are reduced to one row per offer and
    day before the ordering, so that it never sees more rows than there are days."""
    daily = offers.where(F.col("amount").isNotNull()).groupBy("shop", "id", *DAY).agg(F.min("amount").alias("amount"))
    offer_days = Window.partitionBy("shop", "id").orderBy(*DAY)
    steps = daily.withColumn("change", (F.col("amount") - F.lag("amount").over(offer_days)).cast(PRICE_TYPE))
    starts = F.when(F.col("change").isNull() | (F.col("change") != 0), 1).otherwise(0)
    periods = steps.withColumn("period", F.sum(starts).over(offer_days)).groupBy("shop", "id", "period").agg(
        F.min("capture_date").alias("first_date"),
        F.max("capture_date").alias("last_date"),
        F.min("amount").alias("amount"),
        F.count(F.lit(1)).alias("days"),
        F.min_by("change", "capture_date").alias("change"),
    )
    return periods.drop("period").select("shop", "id", "first_date", "last_date", "amount", "days", "change")


def price_comparison_of(offers: DataFrame) -> DataFrame:
    """Per day and article number: how many shops have a price, the lowest and highest
    of their prices, and every shop that asks the lowest."""
    priced = offers.where(F.col("amount").isNotNull() & (F.trim("ean") != F.lit("")))
    per_shop = priced.groupBy(*DAY, "ean", "shop").agg(F.min("amount").alias("amount"))
    tyres = per_shop.groupBy(*DAY, "ean").agg(
        F.count(F.lit(1)).alias("shops"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.collect_list(F.struct("shop", "amount")).alias("prices"),  # one entry per shop
    )
    cheapest = F.transform(F.filter("prices", lambda p: p["amount"] == F.col("low")), lambda p: p["shop"])
    return tyres.select(*DAY, "ean", "shops", "low", "high", F.array_sort(cheapest).alias("cheapest"))


def offer_price_history_job_of(captures: DataFrame, target: str) -> DataFrame:
    """Write the price history to ``target/prices`` and lines that are not one JSON
    object, with day and shop, to ``target/rejects``; neither may exist yet."""
    parsed = materialize(parse_offers_by_shop(captures, DAY))
    parsed.where(~F.col("ok")).select(*DAY, "shop", "line").write.mode("errorifexists").parquet(f"{target}/rejects")
    price_history_of(clean_offers_of(parsed, DAY)).write.mode("errorifexists").parquet(f"{target}/prices")
    return captures.sparkSession.read.parquet(f"{target}/prices")


def offer_price_history_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every shop offer's price periods, written as a table."""
    target = target or scratch_path(spark, "offer_price_history_job")
    return offer_price_history_job_of(load_offer_captures(spark, root), target)


def offer_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest shops for each tyre and day."""
    return price_comparison_of(clean_offers_of(parse_offers_by_shop(load_offer_captures(spark, root), DAY), DAY))
