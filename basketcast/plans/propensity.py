"""One propensity run over a set of source tables.

``PropensityRun`` derives every intermediate table of the job lazily from the
sources and a ``JobConfig``: valid orders, time bounds, labels, history blocks
and the person feature table.  Nothing runs until a caller asks for a result,
and a property is built once per run, so the DataFrames that several results
share are the same plan objects (Spark then reuses their exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.config import DEFAULT_CONFIG, JobConfig
from basketcast.functions.times import days_before
from basketcast.operators import features as feat
from basketcast.operators import labels as lab
from basketcast.operators import prepare as prep
from basketcast.operators.joins import broadcast_if_small, never_broadcast
from basketcast.sources.tables import Sources

PERSON = feat.PERSON
#: Properties of a run that hold history orders joined with their facts.
HISTORY_TABLES = ("history_spend", "history_target", "history_payments", "history_reviews")


class PropensityRun:
    """Lazy tables of one run: sources in, labels and features out."""

    def __init__(
        self, sources: Sources, config: JobConfig = DEFAULT_CONFIG, as_of: Column | None = None, ahead: bool = False
    ):
        """``as_of`` limits the run to valid orders placed at or before that time.

        With ``ahead`` the run looks at the window after the data instead:
        history is every valid order up to the latest one, and labels, being
        in the future, are all 0.
        """
        self.sources = sources
        self.config = config
        self.as_of = as_of
        self.ahead = ahead

    def next_window(self) -> PropensityRun:
        """The run whose features describe persons as of the latest order, for scoring the coming window."""
        return PropensityRun(self.sources, self.config, as_of=self.as_of, ahead=True)

    def earlier(self) -> PropensityRun:
        """The same job as it ran one horizon ago, when the data ended at this run's cutoff.

        Orders after the cutoff are unknown to it; so are their lines,
        payments and reviews, which reach features only through history
        orders.  The person spine is the same, since accounts carry no date.
        What it knows is part of this run's history, so it takes that from
        this run's joined tables, which may have been written.
        """
        run = PropensityRun(self.sources, self.config, as_of=self.bounds.cutoff)
        run.person_states = self.person_states
        run.person_orders = self.person_orders.where(F.col("purchase_ts") <= run.as_of)
        run.buyers = self.history_target.where(F.col("purchase_ts") >= run.bounds.window_start).select(PERSON).distinct()
        for name in HISTORY_TABLES:
            facts = getattr(self, name)
            setattr(run, name, None if facts is None else facts.where(F.col("purchase_ts") <= run.bounds.cutoff))
        return run

    # -- preparation -----------------------------------------------------
    @cached_property
    def orders_with_ts(self) -> DataFrame:
        return prep.with_purchase_ts(self.sources.purchase_orders)

    @cached_property
    def valid_orders(self) -> DataFrame:
        orders = prep.clean_orders(self.sources.purchase_orders)
        return orders if self.as_of is None else orders.where(F.col("purchase_ts") <= self.as_of)

    @cached_property
    def id_map(self) -> DataFrame:
        return prep.identity_map(self.sources.customers)

    @cached_property
    def person_states(self) -> DataFrame:
        return prep.person_states(self.sources.customers)

    @cached_property
    def enriched_items(self) -> DataFrame:
        s = self.sources
        return prep.enrich_items(s.order_items, s.products, s.category_translation)

    # -- time split and label -------------------------------------------
    @cached_property
    def bounds(self) -> lab.PeriodBounds:
        b = lab.bounds_of(self.valid_orders, self.config.prediction_days)
        if not self.ahead:
            return b
        return lab.PeriodBounds(max_date=b.max_date, window_start=days_before(b.max_date, -1), cutoff=b.max_date)

    @cached_property
    def window_orders(self) -> DataFrame:
        return lab.prediction_orders(self.valid_orders, self.bounds)

    @cached_property
    def person_orders(self) -> DataFrame:
        """Valid orders of known accounts with their person.

        One join of orders to accounts serves both the window and the
        history, so that shuffle runs once per plan.
        """
        return self.valid_orders.join(never_broadcast(self.id_map), "customer_id").select(
            "order_id", "customer_id", "purchase_ts", PERSON
        )

    @cached_property
    def target_spend(self) -> DataFrame:
        """Per order with a target-category line: spend on such lines and a flag.

        The target's products are picked first, so only their lines are
        shuffled; they are broadcast when a count shows that they are few.
        """
        s = self.sources
        cats = prep.product_categories(s.products, s.category_translation)
        target = cats.where(F.col("category_english") == F.lit(self.config.target_category)).select("product_id")
        return feat.target_spend(s.order_items.join(broadcast_if_small(target), "product_id", "left_semi"))

    @cached_property
    def target_lines(self) -> DataFrame:
        return lab.target_items(self.enriched_items, self.window_orders, self.config.target_category)

    @cached_property
    def buyers(self) -> DataFrame:
        """Distinct persons with a window order holding a target line."""
        window = self.person_orders.where(F.col("purchase_ts") >= self.bounds.window_start)
        return window.join(never_broadcast(self.target_spend), "order_id", "left_semi").select(PERSON).distinct()

    @cached_property
    def labels(self) -> DataFrame:
        """``customer_unique_id``, ``customer_state``, ``label`` for every person."""
        return lab.purchase_label(self.person_states, self.buyers)

    # -- history ----------------------------------------------------------
    @cached_property
    def history_orders(self) -> DataFrame:
        """History orders of known accounts with their person."""
        return self.person_orders.where(F.col("purchase_ts") <= self.bounds.cutoff).select(
            "order_id", "purchase_ts", PERSON
        )

    @cached_property
    def history_items(self) -> DataFrame:
        return feat.history_facts(self.enriched_items, self.history_orders)

    @cached_property
    def history_spend(self) -> DataFrame:
        """History orders with their spend, null without lines."""
        return self.history_orders.join(never_broadcast(feat.order_spend(self.sources.order_items)), "order_id", "left")

    @cached_property
    def history_target(self) -> DataFrame:
        """History orders with a target-category line and their spend on such lines."""
        return self.history_orders.join(never_broadcast(self.target_spend), "order_id")

    @cached_property
    def history_payments(self) -> DataFrame | None:
        p = self.sources.order_payments
        return None if p is None else feat.history_facts(p, self.history_orders)

    @cached_property
    def history_reviews(self) -> DataFrame | None:
        r = self.sources.order_reviews
        return None if r is None else feat.history_facts(r, self.history_orders)

    @cached_property
    def spend_block(self) -> DataFrame:
        return feat.spend_block(self.history_spend, self.bounds)

    @cached_property
    def target_block(self) -> DataFrame:
        return feat.target_block(self.history_target, self.bounds)

    @cached_property
    def payment_block(self) -> DataFrame | None:
        hp = self.history_payments
        return None if hp is None else feat.payment_block(hp)

    @cached_property
    def review_block(self) -> DataFrame | None:
        hr = self.history_reviews
        return None if hr is None else feat.review_block(hr)

    @cached_property
    def imputed_reviews(self) -> DataFrame | None:
        rb = self.review_block
        if rb is None:
            return None
        return feat.impute_review_scores(self.person_states, rb, self.config.neutral_review_score)

    # -- feature table ----------------------------------------------------
    @cached_property
    def feature_table(self) -> DataFrame:
        return self.feature_rows()

    def feature_rows(self, *more: Column) -> DataFrame:
        """One row per person: key, label, state and the history features.

        ``more`` may use the features as they are before defaults are filled in.

        Payment and review columns are absent when those tables are not
        supplied.  Every block is keyed by person, so the joins are
        co-partitioned with the spine.
        """
        cfg = self.config
        spend = self.spend_block.drop("monetary_exact")
        table = self.labels.join(never_broadcast(spend), PERSON, "left").join(never_broadcast(self.target_block), PERSON, "left")
        cols = [
            F.col(PERSON),
            F.col("label"),
            F.col("customer_state"),
            F.coalesce("recency", F.lit(cfg.recency_default)).cast("int").alias("recency"),
            F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
            F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
            F.coalesce("target_purchase_count", F.lit(0)).cast("bigint").alias("target_purchase_count"),
            F.coalesce("target_purchase_amount", F.lit(0.0)).alias("target_purchase_amount"),
            F.coalesce("target_recency", F.lit(cfg.recency_default)).cast("int").alias("target_recency"),
            (F.coalesce("target_purchase_count", F.lit(0)) > 0).cast("int").alias("has_purchased_target_before"),
        ]
        if self.payment_block is not None:
            table = table.join(never_broadcast(self.payment_block.drop("payment_value_exact")), PERSON, "left")
            cols += [
                F.coalesce("payment_types_count", F.lit(0)).cast("bigint").alias("payment_types_count"),
                F.coalesce("payment_installments_mean", F.lit(0.0)).alias("payment_installments_mean"),
                F.coalesce("payment_installments_max", F.lit(0)).cast("int").alias("payment_installments_max"),
                F.coalesce("payment_value_sum", F.lit(0.0)).alias("payment_value_sum"),
                F.coalesce("payment_value_mean", F.lit(0.0)).alias("payment_value_mean"),
            ]
        if self.review_block is not None:
            fill = feat.review_fill_value(self.review_block, cfg.neutral_review_score).scalar()
            table = table.join(never_broadcast(self.review_block), PERSON, "left")
            cols += [
                F.coalesce("review_score_mean", fill).alias("review_score_mean"),
                F.coalesce("review_score_median", fill).alias("review_score_median"),
                F.coalesce("review_score_min", fill).alias("review_score_min"),
                F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
            ]
        return table.select(*cols, *more)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """History feature columns present in this run, in model order."""
        names = list(feat.HISTORY_FEATURES)
        if self.sources.order_payments is None:
            names = [n for n in names if n not in feat.PAYMENT_COLUMNS]
        if self.sources.order_reviews is None:
            names = [n for n in names if n not in feat.REVIEW_COLUMNS]
        return tuple(names)
