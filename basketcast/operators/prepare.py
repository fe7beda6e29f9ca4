"""Preparation: category names, enriched order lines, valid orders, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.times import invalid_time_reason, parse_purchase_time
from basketcast.operators.joins import broadcast_if_small


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with ``category_english``, null when it has no translation.

    The match is exact text (case and white space count) and a null category
    matches nothing.  Category names are unique in ``translation``, so no
    product row is multiplied; the small name table is broadcast after a size
    check, which keeps the product scan free of a shuffle.
    """
    names = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("category_english"),
    )
    joined = products.join(
        broadcast_if_small(names), products["product_category_name"] == F.col("_category"), "left"
    )
    return joined.select("product_id", "product_category_name", "category_english")


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``(product_id, category_english)`` for every product."""
    return translate_categories(products, translation).select("product_id", "category_english")


def enrich_items(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every order line, repeats kept, with its product's English category.

    The category is null when the product is unknown or its category is null
    or untranslated.  One product may carry a large share of all lines.  Product
    ids are unique in ``products`` and neither side of the join is aggregated,
    so adaptive execution can split such a product's lines over many tasks and
    the lines are read once.
    """
    cats = product_categories(products, translation)
    return items.join(cats, "product_id", "left").select(*items.columns, "category_english")


def with_purchase_ts(orders: DataFrame) -> DataFrame:
    """Orders with ``purchase_ts``, the parsed purchase time or null."""
    return orders.withColumn("purchase_ts", parse_purchase_time(F.col("order_purchase_timestamp")))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders whose purchase time is valid, with the parsed ``purchase_ts``.

    Nothing else removes an order: cancelled orders, unknown accounts and
    orders without lines stay.
    """
    return (
        with_purchase_ts(orders)
        .where(F.col("purchase_ts").isNotNull())
        .select("order_id", "customer_id", "order_status", "purchase_ts")
    )


def quarantined_orders(orders: DataFrame) -> DataFrame:
    """Orders with a missing or invalid purchase time: the whole rows, unchanged, with a reason."""
    text = F.col("order_purchase_timestamp")
    return orders.where(parse_purchase_time(text).isNull()).select("*", invalid_time_reason(text).alias("reason"))


def identity_map(customers: DataFrame) -> DataFrame:
    """Account-to-person pairs.

    ``customer_id`` is the key of ``customers``, so the pairs are already
    distinct and no shuffle is needed to deduplicate them.
    """
    return customers.select("customer_id", "customer_unique_id")


def person_states(customers: DataFrame) -> DataFrame:
    """Every distinct person with the state of their byte-wise smallest account id.

    The state is taken as stored, null included, even if another account of
    the same person has one.  One grouped aggregation gives both the person
    spine and the state; partial aggregation keeps a person with many
    accounts from loading one task.
    """
    return customers.groupBy("customer_unique_id").agg(
        F.min_by("customer_state", "customer_id").alias("customer_state")
    )


def customer_spine(customers: DataFrame) -> DataFrame:
    """Every distinct person of ``customers``, with or without orders."""
    return customers.select("customer_unique_id").distinct()
