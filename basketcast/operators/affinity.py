"""How well each category suits each person, learned from what persons buy beside each other.

The chance that someone who bought one category buys another is the share of its
buyers who did, drawn towards the other's popularity where buyers are few. A
person's affinity is the mean of these chances over the categories they bought.
The model is a square table of categories, however many persons there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buyers with average taste that are added to those of each category.
PRIOR_BUYERS = 20.0


def baskets(lines: DataFrame, person: str) -> DataFrame:
    """(person, bought): each person's orders per category, from (person, order_id, category_english)."""
    known = lines.where("category_english IS NOT NULL").select(person, "category_english", "order_id").distinct()
    orders = known.groupBy(person, "category_english").agg(F.count(F.lit(1)).alias("orders"))
    return orders.groupBy(person).agg(F.map_from_entries(F.collect_list(F.struct("category_english", "orders"))).alias("bought"))


def _counts(bought: pd.Series, names: list[str]) -> np.ndarray:
    """Orders per person and category."""
    place = {name: i for i, name in enumerate(names)}
    out = np.zeros((len(bought), len(names)))
    for row, own in enumerate(bought):
        for name, orders in dict(own).items():
            out[row, place[name]] = orders
    return out


def learn(people: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Category names in byte order, each one's buyers, and the chances [bought, other] from baskets.

    The chance of a category given itself is that of ordering it again.
    """
    found = people.select(F.explode(F.map_keys("bought"))).distinct().collect()
    names = sorted((r[0] for r in found), key=str.encode)

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(names)))
        buyers = np.zeros(len(names))
        for batch in batches:
            orders = _counts(batch["bought"], names)
            has = (orders > 0).astype(float)
            own = has.T @ has
            np.fill_diagonal(own, (orders > 1).sum(axis=0))
            total += own
            buyers += has.sum(axis=0)
        yield pd.DataFrame({"row": range(len(names)), "both": list(total), "buyers": buyers})

    parts = people.select("bought").mapInPandas(together, "row int, both array<double>, buyers double")
    cells = parts.select("row", "buyers", F.posexplode("both").alias("other", "both")).groupBy("row", "other").agg(F.sum("both"), F.sum("buyers"))
    both, buyers = np.zeros((len(names), len(names))), np.zeros(len(names))
    for row, other, n, own in cells.collect():
        both[row, other], buyers[row] = n, own
    popular = buyers / max(buyers.sum(), 1)
    return names, buyers, (both + PRIOR_BUYERS * popular) / (buyers[:, None] + PRIOR_BUYERS)


def rank_categories(people: DataFrame, person: str, names: list[str], chances: np.ndarray) -> DataFrame:
    """(person, category_english, orders, affinity, position) for every person and category."""

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            orders = _counts(batch["bought"], names)
            has = orders > 0
            affinity = has @ chances / has.sum(axis=1, keepdims=True)
            order = np.argsort(-affinity, axis=1, kind="stable")
            position = np.empty_like(order)
            np.put_along_axis(position, order, np.arange(1, len(names) + 1)[None, :], axis=1)
            yield pd.DataFrame(
                {
                    person: np.repeat(batch[person].to_numpy(), len(names)),
                    "category_english": np.tile(np.array(names, object), len(batch)),
                    "orders": orders.ravel().astype(np.int64),
                    "affinity": affinity.ravel(),
                    "position": position.ravel(),
                }
            )

    return people.mapInPandas(ranked, f"{person} string, category_english string, orders bigint, affinity double, position int")
