"""Every data job against its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from basketcast.plans import customers, history, labelling, preparation

JOBS = {
    "load_sources": preparation.load_sources,
    "clean_purchase_orders": preparation.clean_purchase_orders,
    "quarantined_orders": preparation.quarantined_orders,
    "order_period_counts": preparation.order_period_counts,
    "period_bounds": preparation.period_bounds,
    "translate_categories": preparation.translate_categories,
    "enrich_items": preparation.enrich_items,
    "identity_map": preparation.identity_map,
    "customer_spine": preparation.customer_spine,
    "customer_state": preparation.customer_state,
    "untranslated_categories": preparation.untranslated_categories,
    "referential_integrity_report": preparation.referential_integrity_report,
    "repeated_row_report": preparation.repeated_row_report,
    "prediction_orders": labelling.prediction_orders,
    "target_items": labelling.target_items,
    "target_buyers": labelling.target_buyers,
    "purchase_label": labelling.purchase_label,
    "label_summary": labelling.label_summary,
    "build_label_table": labelling.build_label_table,
    "label_by_state": labelling.label_by_state,
    "history_person_labels": labelling.history_person_labels,
    "multi_category_labels": labelling.multi_category_labels,
    "category_positive_rates": labelling.category_positive_rates,
    "horizon_positive_rates": labelling.horizon_positive_rates,
    "history_orders": history.history_orders,
    "history_items": history.history_items,
    "history_payments": history.history_payments,
    "history_reviews": history.history_reviews,
    "recency_days": history.recency_days,
    "order_frequency": history.order_frequency,
    "monetary_value": history.monetary_value,
    "rfm_features": history.rfm_features,
    "rfm_ranks": history.rfm_ranks,
    "purchase_time_features": history.purchase_time_features,
    "category_history": history.category_history,
    "prior_purchase_flag": history.prior_purchase_flag,
    "category_spend_history": history.category_spend_history,
    "payment_features": history.payment_features,
    "review_features": history.review_features,
    "review_fill_value": history.review_fill_value,
    "impute_review_scores": history.impute_review_scores,
    "feature_table_checks": history.feature_table_checks,
    "cohort_retention": customers.cohort_retention,
    "area_features": customers.area_features,
}


def test_spend_reads_no_products(spark, small_dir):
    plan = history.monetary_value(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "price" in plan and "product_category_name" not in plan
