"""The feature table on a small hand-built set of tables with known answers.

Target category ``promo``, 90 days: max_date 2018-06-30 12:00, window start
2018-04-02 12:00 and cutoff 2018-04-01 12:00.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketcast.config import JobConfig
from basketcast.plans.propensity import PropensityRun
from basketcast.sources.tables import Sources

CONFIG = JobConfig(target_category="promo")


def _sources(spark, with_payments=True, with_reviews=True, translation=(("PROMO", "promo"),)):
    customers = spark.createDataFrame(
        [("c1", "A", "SP"), ("c2", "A", "RJ"), ("c3", "B", "MG"), ("c4", "C", "SP"), ("c5", "D", None), ("c6", "E", "RJ")],
        "customer_id STRING, customer_unique_id STRING, customer_state STRING",
    )
    products = spark.createDataFrame(
        [("p1", "PROMO"), ("p2", "SMALL"), ("p3", None)], "product_id STRING, product_category_name STRING"
    )
    names = spark.createDataFrame(
        list(translation), "product_category_name STRING, product_category_name_english STRING"
    )
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2018-01-01 18:00:00"),
            ("o2", "c2", "delivered", "2018-03-31 13:00:00"),  # 23 hours before cutoff
            ("o3", "c3", "canceled", "2018-04-01 12:00:00"),  # exactly at cutoff
            ("o4", "c5", "delivered", "2018-04-02 00:00:00"),  # in the one-day gap
            ("o5", "c4", "delivered", "2018-04-02T12:00:00"),  # exactly at window start
            ("o6", "c1", "delivered", "2018-06-30 12:00:00"),  # sets max_date
            ("o7", "c3", "delivered", "junk"),  # invalid time
            ("o8", "c6", "delivered", "2018-03-01 12:00:00"),  # no lines
            ("o9", "c9", "delivered", "2018-02-01 12:00:00"),  # unknown account
        ],
        "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp STRING",
    )
    items = spark.createDataFrame(
        [
            (o, i, p, Decimal(v))
            for i, (o, p, v) in enumerate(
                [("o1", "p1", "10"), ("o1", "p1", "10"), ("o2", "p2", "30"), ("o3", "p3", "40"), ("o4", "p1", "50"),
                 ("o5", "p1", "60"), ("o6", "p1", "70"), ("o7", "p1", "80"), ("o9", "p1", "90")]
            )
        ],
        "order_id STRING, order_item_id INT, product_id STRING, price DECIMAL(12,2)",
    )
    payments = spark.createDataFrame(
        [("o1", 1, "card", 3, Decimal("15")), ("o1", 2, "voucher", 1, Decimal("9")), ("o2", 1, "card", 2, Decimal("36")),
         ("o3", 1, "slip", 1, Decimal("44")), ("o6", 1, "card", 9, Decimal("77"))],
        "order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, payment_value DECIMAL(12,2)",
    )
    reviews = spark.createDataFrame(
        [("r1", "o1", 5), ("r2", "o1", 5), ("r3", "o2", 2), ("r4", "o3", 1), ("r5", "o3", 2), ("r6", "o5", 5)],
        "review_id STRING, order_id STRING, review_score INT",
    )
    return Sources(
        customers, orders, items, products, names,
        payments if with_payments else None,
        reviews if with_reviews else None,
    )


EXPECTED = {
    # person: label, state, recency, frequency, monetary, target count, target amount, target recency,
    # flag, payment types, inst mean, inst max, pay sum, pay mean, review mean, median, min, count
    "A": (1, "SP", 0, 2, 50.0, 1, 20.0, 89, 1, 2, 2.0, 3, 60.0, 20.0, 4.0, 5.0, 2.0, 3),
    "B": (0, "MG", 0, 1, 40.0, 0, 0.0, 9999, 0, 1, 1.0, 1, 44.0, 44.0, 1.5, 1.5, 1.0, 2),
    "C": (1, "SP", 9999, 0, 0.0, 0, 0.0, 9999, 0, 0, 0.0, 0, 0.0, 0.0, 2.75, 2.75, 2.75, 0),
    "D": (0, None, 9999, 0, 0.0, 0, 0.0, 9999, 0, 0, 0.0, 0, 0.0, 0.0, 2.75, 2.75, 2.75, 0),
    "E": (0, "RJ", 31, 1, 0.0, 0, 0.0, 9999, 0, 0, 0.0, 0, 0.0, 0.0, 2.75, 2.75, 2.75, 0),
}


def test_feature_table_matches_hand_computed_values(spark):
    table = PropensityRun(_sources(spark), CONFIG).feature_table
    got = {r[0]: tuple(r[1:]) for r in table.collect()}
    assert got == EXPECTED


def test_bounds_keep_time_of_day(spark):
    run = PropensityRun(_sources(spark), CONFIG)
    from basketcast.operators.labels import period_bounds

    row = period_bounds(run.valid_orders, 90).first()
    assert str(row.max_date) == "2018-06-30 12:00:00"
    assert str(row.window_start) == "2018-04-02 12:00:00"
    assert str(row.cutoff) == "2018-04-01 12:00:00"


def test_optional_blocks_are_left_out(spark):
    run = PropensityRun(_sources(spark, with_payments=False, with_reviews=False), CONFIG)
    cols = run.feature_table.columns
    assert "payment_value_sum" not in cols and "review_count" not in cols
    assert cols[-1] == "has_purchased_target_before"


def test_category_never_sold_gives_defaults(spark):
    run = PropensityRun(_sources(spark), JobConfig(target_category="nothing_sold"))
    rows = run.feature_table.select("label", "target_purchase_count", "target_purchase_amount", "target_recency").collect()
    assert {tuple(r) for r in rows} == {(0, 0, 0.0, 9999)}


def test_no_reviews_fill_with_neutral_score(spark):
    s = _sources(spark)
    empty = s.order_reviews.limit(0)
    run = PropensityRun(Sources(s.customers, s.purchase_orders, s.order_items, s.products, s.category_translation, s.order_payments, empty), CONFIG)
    rows = run.feature_table.select("review_score_mean", "review_score_median", "review_score_min", "review_count").collect()
    assert {tuple(r) for r in rows} == {(3.0, 3.0, 3.0, 0)}


def test_one_hot_keeps_every_level_and_null_is_all_zero(spark):
    from basketcast.operators.encoding import one_hot_long, state_levels

    run = PropensityRun(_sources(spark), CONFIG)
    levels = state_levels(run.person_states)
    assert levels == ["MG", "RJ", "SP"]
    rows = one_hot_long(run.person_states).collect()
    ones = {r.customer_unique_id: r.level for r in rows if r.indicator == 1}
    assert ones == {"A": "SP", "B": "MG", "C": "SP", "E": "RJ"}
    assert len(rows) == 5 * 3


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_features_ignore_partitioning(spark, parts):
    s = _sources(spark)
    shuffled = Sources(*[None if df is None else df.repartition(parts) for df in (
        s.customers, s.purchase_orders, s.order_items, s.products, s.category_translation, s.order_payments, s.order_reviews)])
    got = {r[0]: tuple(r[1:]) for r in PropensityRun(shuffled, CONFIG).feature_table.collect()}
    assert got == EXPECTED


# History up to the latest order (2018-06-30 12:00); labels of the unseen window are all 0.
# person: label, recency, frequency, monetary, target count, target amount, target recency
AHEAD = {
    "A": (0, 0, 3, 120.0, 2, 90.0, 0),
    "B": (0, 90, 1, 40.0, 0, 0.0, 9999),
    "C": (0, 89, 1, 60.0, 1, 60.0, 89),
    "D": (0, 89, 1, 50.0, 1, 50.0, 89),
    "E": (0, 121, 1, 0.0, 0, 0.0, 9999),
}


def test_next_window_features_use_all_history(spark):
    table = PropensityRun(_sources(spark), CONFIG).next_window().feature_table
    cols = ["customer_unique_id", "label", "recency", "frequency", "monetary",
            "target_purchase_count", "target_purchase_amount", "target_recency"]
    got = {r[0]: tuple(r[1:]) for r in table.select(*cols).collect()}
    assert got == AHEAD


def test_one_hot_keeps_thousands_of_levels(spark):
    from basketcast.operators.encoding import one_hot_long

    states = spark.range(6000).selectExpr("concat('p', id) AS customer_unique_id", "concat('s', id) AS customer_state")
    rows = one_hot_long(states).where("customer_unique_id IN ('p0', 'p5999')").collect()
    assert len(rows) == 12_000
    assert {(r.customer_unique_id, r.level) for r in rows if r.indicator} == {("p0", "s0"), ("p5999", "s5999")}
