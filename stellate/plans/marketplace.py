"""A car-marketplace star schema: six dimensions and three facts (ads, views, favourites).

The loader takes four source tables: ``users`` (user_id, username),
``listings`` (listing_id, dealer_id, make, model, city, category, price,
listed_at), ``views`` (user_id, listing_id, viewed_at) and ``favourites``
(user_id, listing_id, saved_at).  Dimension keys are dense in natural-key
order, facts look them up with shuffled joins, and views are counted per
listing and day before the key lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.columns import date_key
from stellate.operators.identity import assign_dense_keys
from stellate.plans.warehouse import calendar
from stellate.sources.storage import write_table

MARKETPLACE_TABLES = ("dim_date", "dim_user", "dim_dealer", "dim_car", "dim_city", "dim_category",
                      "fact_ads", "fact_views", "fact_favourites")


def load_marketplace(spark: SparkSession, src: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write the nine marketplace tables under ``target`` and return them."""
    listings, views, favs = src["listings"], src["views"], src["favourites"]
    bounds = (
        listings.select(F.to_date("listed_at").alias("d"))
        .unionByName(views.select(F.to_date("viewed_at").alias("d")))
        .unionByName(favs.select(F.to_date("saved_at").alias("d")))
        .agg(F.min("d"), F.max("d")).first()
    )
    out: dict[str, DataFrame] = {}
    if bounds[0] is None:
        cal = calendar(spark, "2000-01-01", "1999-12-31")
    else:
        cal = calendar(spark, f"{bounds[0].year:04d}-01-01", f"{bounds[1].year:04d}-12-31")
    out["dim_date"] = write_table(cal.withColumn("quarter", F.quarter("date_value")), f"{target}/dim_date")

    def keyed(name: str, df: DataFrame, order: list[str], key: str) -> DataFrame:
        out[name] = write_table(assign_dense_keys(df, order, key), f"{target}/{name}")
        return out[name]

    users = keyed("dim_user", src["users"].select("user_id", "username"), ["user_id"], "user_key")
    dealers = keyed("dim_dealer", listings.select("dealer_id").distinct(), ["dealer_id"], "dealer_key")
    cars = keyed("dim_car", listings.select("make", "model").distinct(), ["make", "model"], "car_key")
    cities = keyed("dim_city", listings.select("city").distinct(), ["city"], "city_key")
    cats = keyed("dim_category", listings.select("category").distinct(), ["category"], "category_key")
    ads = (
        listings.join(dealers, "dealer_id").join(cars, ["make", "model"]).join(cities, "city").join(cats, "category")
        .select("listing_id", date_key("listed_at").alias("date_key"), "dealer_key", "car_key", "city_key",
                "category_key", "price")
    )
    ads = write_table(ads.withColumn("ad_count", F.lit(1)), f"{target}/fact_ads", partition_by=["date_key"])
    out["fact_ads"] = ads
    ad_keys = ads.select("listing_id", "dealer_key", "car_key", "city_key", "category_key")
    per_day = views.groupBy("listing_id", date_key("viewed_at").alias("date_key")).agg(
        F.count(F.lit(1)).alias("view_count"), F.countDistinct("user_id").alias("viewers"))
    out["fact_views"] = write_table(per_day.join(ad_keys, "listing_id"), f"{target}/fact_views", partition_by=["date_key"])
    fav = favs.join(users.select("user_id", "user_key"), "user_id").join(ad_keys, "listing_id").select(
        date_key("saved_at").alias("date_key"), "user_key", "listing_id", "dealer_key", "car_key", "city_key",
        "category_key", F.lit(1).alias("favourite_count"))
    out["fact_favourites"] = write_table(fav, f"{target}/fact_favourites", partition_by=["date_key"])
    return out


def marketplace_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = None
    for name in MARKETPLACE_TABLES:
        one = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
