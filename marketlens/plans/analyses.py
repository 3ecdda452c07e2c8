"""Named analyses in dependency order: results that others build on come first."""

from __future__ import annotations

from marketlens.plans import (basket, census, churn, clv, cohort, customer, delivery, funnel, growth, pareto,
                              price_index, profile, rfm, sellers, summaries)


def _by_name(*analyses) -> dict:
    return {a.__name__: a for a in analyses}


MARKETPLACE_ANALYSES = _by_name(
    funnel.order_status_counts, funnel.funnel_status, funnel.funnel_loss_stages, funnel.cancellations_by_month,
    funnel.cancel_rate_by_payment,
    cohort.cohort_retention, cohort.cohort_summary, cohort.cohort_retention_matrix, cohort.cohort_revenue_retention,
    rfm.rfm_scores, rfm.rfm_segment_summary, rfm.rfm_segments_ntile, rfm.rfm_sample, rfm.rfm_quantile_edges_approx,
    rfm.rfm_segment_moves,
    clv.clv_transaction_summary, clv.clv_bgnbd_fit, clv.clv_gamma_gamma_fit, clv.clv_scores, clv.clv_tiers,
    clv.clv_histogram, clv.clv_top_customers, clv.clv_holdout_validation,
    growth.growth_monthly, growth.revenue_monthly, growth.growth_extremes, growth.revenue_mom_flags,
    churn.churn_features, churn.churn_label_summary, churn.churn_features_imputed, churn.churn_split,
    churn.churn_model_scores, churn.churn_model_evaluation, churn.churn_feature_importance, churn.churn_risk_tiers,
    churn.churn_high_risk, churn.churn_probability_histogram,
    customer.customer_profile,
    pareto.pareto_products, pareto.pareto_categories, pareto.pareto_sellers, pareto.pareto_thresholds,
    pareto.pareto_top20_categories,
    sellers.seller_scorecard, sellers.seller_ranking, sellers.seller_top_bottom, sellers.seller_by_state,
    sellers.seller_top30, sellers.seller_metric_profile,
) | {"delivery_facts": delivery.delivery_fact_rows} | _by_name(
    delivery.delivery_kpis, delivery.delivery_by_state, delivery.delivery_by_state_orders,
    delivery.delivery_monthly_sla, delivery.delivery_review_by_status, delivery.delivery_state_extremes,
    delivery.describe_delivery_facts, summaries.describe_results, profile.persons_per_month_approx,
)

STATISTICS_ANALYSES = {
    "index_series_ingest": price_index.index_series,
    "region_census_ingest": census.region_census_rows,
    "industry_census_ingest": census.industry_census_rows,
} | _by_name(
    census.stat_class_labels,
    price_index.index_item_coverage, price_index.index_yoy, price_index.index_peak_inflation,
    price_index.index_latest_comparison, price_index.index_era_stats, price_index.index_era_label,
    price_index.index_trend_forecast,
    census.industry_sales_yoy, census.industry_growth_extremes, census.wholesale_retail_totals, census.region_ranking,
    census.region_trade_split, census.region_trade_rankings,
)

SHOP_ANALYSES = _by_name(
    basket.basket_clean_lines, basket.basket_top_products, basket.basket_sets, basket.basket_density,
    basket.basket_itemsets, basket.basket_rules, basket.basket_rule_side_counts, basket.basket_top_rules,
    basket.basket_recommendations,
)

DEFAULT_EXPORTS = ("cohort_retention", "rfm_scores", "clv_scores", "funnel_status", "basket_rules", "growth_monthly",
                   "churn_model_scores", "pareto_products", "pareto_categories", "pareto_sellers", "seller_ranking",
                   "delivery_facts", "delivery_by_state")

# Analyses of the rows of another one, which a job that computes both can keep.
ROWS_FROM = dict.fromkeys(("delivery_kpis", "delivery_by_state", "delivery_monthly_sla", "delivery_review_by_status",
                           "delivery_state_extremes", "describe_delivery_facts"), "delivery_facts")


def analysis(name: str):
    """The analysis function of a name."""
    known = MARKETPLACE_ANALYSES | STATISTICS_ANALYSES | SHOP_ANALYSES
    if name not in known:
        raise KeyError(f"unknown analysis {name!r}")
    return known[name]
