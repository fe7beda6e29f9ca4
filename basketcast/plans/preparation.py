"""Jobs that load, clean and check the source tables.

Every job takes a Spark session and the folder holding the seven tables and
returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import labels as lab
from basketcast.operators import prepare as prep
from basketcast.operators import quality
from basketcast.plans.common import open_run, output_dir, write_table
from basketcast.sources.tables import read_raw_table, read_sources, read_table, row_counts, write_typed_copies


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven tables by name with fixed types and report rows read per table.

    Writes a typed Parquet copy of each table to a fresh output folder and
    counts the rows of the copies, repeated rows included.  A missing table
    or used column raises ``SourceError`` naming it.
    """
    sources = read_sources(spark, data_dir)
    paths = write_typed_copies(sources, f"{output_dir(spark, 'typed-sources')}")
    return row_counts(spark, paths)


def clean_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with their parsed purchase time; invalid rows go to quarantine.

    Writes two tables to a fresh folder: ``valid_orders`` (typed) and
    ``quarantine`` (the invalid rows unchanged, with a reason).  Returns the
    written valid orders.
    """
    orders = read_table(spark, data_dir, "purchase_orders")
    out = output_dir(spark, "clean-orders")
    raw = read_raw_table(spark, data_dir, "purchase_orders")
    prep.quarantined_orders(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_table(prep.clean_orders(orders), f"{out}/valid_orders")


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dropped for a missing, blank or invalid purchase time, with the reason."""
    orders = read_table(spark, data_dir, "purchase_orders")
    return prep.quarantined_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp", "reason")


def order_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in history, in the one-day gap, in the window, and invalid ones."""
    run = open_run(spark, data_dir)
    return lab.order_period_counts(run.orders_with_ts, run.bounds)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase time, start of the 90-day window and the feature cutoff."""
    run = open_run(spark, data_dir)
    return lab.period_bounds(run.valid_orders, run.config.prediction_days)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its English category, null when untranslated."""
    s = open_run(spark, data_dir).sources
    return prep.translate_categories(s.products, s.category_translation)


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's English category."""
    return open_run(spark, data_dir).enriched_items.select(
        "order_id", "order_item_id", "product_id", "price", "category_english"
    )


def identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account-to-person pairs."""
    return open_run(spark, data_dir).id_map


def customer_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct person, with or without orders."""
    return prep.customer_spine(open_run(spark, data_dir).sources.customers)


def customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's state, from their account with the smallest id."""
    return open_run(spark, data_dir).person_states


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source categories with no English name and how many products and lines use them."""
    s = open_run(spark, data_dir).sources
    return quality.untranslated_categories(s.products, s.category_translation, s.order_items)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference finds no match, per check."""
    s = open_run(spark, data_dir).sources
    checks = [
        quality.unmatched_reference_count("orders_unknown_account", s.purchase_orders, "customer_id", s.customers, "customer_id"),
        quality.unmatched_reference_count("items_unknown_order", s.order_items, "order_id", s.purchase_orders, "order_id"),
        quality.unmatched_reference_count("items_unknown_product", s.order_items, "product_id", s.products, "product_id"),
        quality.unmatched_reference_count("payments_unknown_order", s.order_payments, "order_id", s.purchase_orders, "order_id"),
        quality.unmatched_reference_count("reviews_unknown_order", s.order_reviews, "order_id", s.purchase_orders, "order_id"),
    ]
    return quality.union_all(checks)


# Key of each fact table whose conflicts are reported.
REPEAT_KEYS = {
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting keys in lines, payments and reviews.

    Whole rows are compared over every column the table has.
    """
    frames = [
        quality.repeated_rows(name, read_raw_table(spark, data_dir, name), key)
        for name, key in REPEAT_KEYS.items()
    ]
    return quality.union_all(frames)

