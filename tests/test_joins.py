"""Order lines find their product's category, however many lines one product has."""

from __future__ import annotations

from basketcast.operators.features import history_facts
from basketcast.operators.prepare import enrich_items

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
}


def test_lines_of_a_hot_product_are_split_over_tasks(spark):
    # Made-up lines: product "hot" holds most of them, "gone" is not in the product table.
    lines = [(f"o{i * 7919}", 1, "hot" if i % 8 else f"p{i % 70}", i) for i in range(60_000)]
    lines += [("x1", 1, "gone", 1), ("x1", 1, "gone", 1), ("x2", 1, None, 2)]
    items = spark.createDataFrame(lines, "order_id STRING, item INT, product_id STRING, price INT").repartition(8)
    named = {"hot": "a", "p0": "b", "p2": None} | {f"p{i}": "c" for i in range(4, 70, 2)}
    products = spark.createDataFrame(list(named.items()), "product_id STRING, product_category_name STRING")
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "product_category_name STRING, product_category_name_english STRING")
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    try:
        for k, v in SPLIT_EARLY.items():
            spark.conf.set(k, v)
        found = enrich_items(items, products, names)
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    english = {"a": "A", "b": "B"}
    expected = [(*line, english.get(named.get(line[2]))) for line in lines]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_facts_and_orders_are_shuffled_however_small_their_files_are(spark):
    orders = spark.createDataFrame([("o1", "2024-01-01", "p1"), ("o2", "2024-01-02", "p2")], "order_id STRING, purchase_ts STRING, customer_unique_id STRING")
    facts = spark.createDataFrame([("o1", 5), ("o1", 5), ("o3", 1)], "order_id STRING, payment_value INT")
    found = history_facts(facts, orders)
    assert sorted(map(tuple, found.collect())) == [("o1", 5, "2024-01-01", "p1")] * 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
