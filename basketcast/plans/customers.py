"""Jobs on persons as a whole: how cohorts come back, and what a person's neighbours buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.operators.features import PERSON, order_spend
from basketcast.operators.joins import broadcast_if_small
from basketcast.plans.common import open_run, output_dir, write_table

TABLES = ["customers", "purchase_orders", "order_items", "products", "category_translation"]
#: Leading characters of the postal code that name an area.
AREA_LENGTH = 3


def _month(at: Column) -> Column:
    """Months since year 0."""
    return F.year(at) * 12 + F.month(at) - 1


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by the month of their first purchase: how many buy again in each later month, and their spend so far.

    Every month up to the latest order's is listed, even where nobody bought.
    """
    run = open_run(spark, data_dir, tables=TABLES)
    orders = run.person_orders.join(order_spend(run.sources.order_items), "order_id", "left")
    months = orders.groupBy(PERSON, _month(F.col("purchase_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("order_value"), F.lit(0)).alias("spend")
    )
    first = F.min("month").over(Window.partitionBy(PERSON)).alias("first")  # a person has as many rows as months
    cells = months.select("month", "orders", "spend", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
    # One row for each pair of months from here on.
    found = write_table(cells.agg(F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend")), f"{output_dir(spark, 'cohorts')}/cells")
    since = F.explode(F.sequence(F.lit(0), _month(run.bounds.max_date) - F.col("first"))).alias("months_since")
    cohorts = found.where("months_since = 0").select("first", F.col("active").alias("persons"), since)
    so_far = Window.partitionBy("first").orderBy("months_since")
    active = F.coalesce("active", F.lit(0))
    return cohorts.join(found, ["first", "months_since"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "persons",
        active.alias("active"),
        (active / F.col("persons")).alias("retention"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("double").alias("spend"),
        (F.sum("spend").over(so_far).cast("double") / F.col("persons")).alias("spend_per_person"),
    )


def area_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the other persons of a person's area bought up to the cutoff.

    An area's sums are taken once, and each person's own part is taken off again, so
    no two persons are ever compared. Without a postal code a person has no neighbours.
    """
    run = open_run(spark, data_dir, tables=TABLES)
    accounts = spark.read.parquet(f"{data_dir.rstrip('/')}/customers.parquet")
    area = F.substring(F.min_by(F.col("customer_zip_code_prefix").cast("string"), "customer_id"), 1, AREA_LENGTH)
    people = accounts.groupBy(PERSON).agg(area.alias("area"))
    people = people.join(run.spend_block.select(PERSON, "monetary_exact"), PERSON, "left")
    people = people.join(run.target_block.select(PERSON, F.lit(1).alias("buyer")), PERSON, "left").select(
        PERSON, "area", F.coalesce("monetary_exact", F.lit(0)).alias("spent"), F.coalesce("buyer", F.lit(0)).alias("buyer")
    )
    people = write_table(people, f"{output_dir(spark, 'areas')}/persons")
    totals = people.groupBy("area").agg(F.count(F.lit(1)).alias("n"), F.sum("buyer").alias("buyers"), F.sum("spent").alias("total"))
    others = F.coalesce(F.col("n") - 1, F.lit(0))
    return people.join(broadcast_if_small(totals), "area", "left").select(
        PERSON,
        "area",
        others.alias("neighbours"),
        F.try_divide((F.col("buyers") - F.col("buyer")).cast("double"), others).alias("neighbour_buyer_share"),
        F.try_divide((F.col("total") - F.col("spent")).cast("double"), others).alias("neighbour_spend"),
    )
