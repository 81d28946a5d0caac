"""Every query with reference SQL matches DuckDB on the sample warehouses."""

import pytest

from cadence.plans import cohorts, features, lines, quality, rfm, rules
from tests.oracle import assert_same

CASES = [
    ("load_sales_lines", quality.load_sales_lines, quality.LOAD_SALES_LINES_SQL),
    ("load_customers", quality.load_customers, quality.LOAD_CUSTOMERS_SQL),
    ("customer_sales", quality.customer_sales, quality.CUSTOMER_SALES_SQL),
    ("product_hierarchy", quality.product_hierarchy, quality.PRODUCT_HIERARCHY_SQL),
    ("basket_lines", quality.basket_lines, quality.BASKET_LINES_SQL),
    ("null_counts", quality.null_counts, quality.NULL_COUNTS_SQL),
    ("duplicate_rows", quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    ("iqr_outliers", quality.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    ("dataset_summary", quality.dataset_summary, quality.DATASET_SUMMARY_SQL),
    ("monthly_volume", quality.monthly_volume, quality.MONTHLY_VOLUME_SQL),
    ("customer_activity", quality.customer_activity, quality.CUSTOMER_ACTIVITY_SQL),
    ("currency_sales", rfm.currency_sales, rfm.CURRENCY_SALES_SQL),
    ("rfm_values", rfm.rfm_values, rfm.RFM_VALUES_SQL),
    ("rfm_quintile_scores", rfm.rfm_quintile_scores, rfm.RFM_QUINTILE_SCORES_SQL),
    ("churn_cutoff", features.churn_cutoff, features.CHURN_CUTOFF_SQL),
    ("static_features", features.static_features, features.STATIC_FEATURES_SQL),
    ("purchase_features", features.purchase_features, features.PURCHASE_FEATURES_SQL),
    ("recent_activity", features.recent_activity, features.RECENT_ACTIVITY_SQL),
    ("rfm_tertile_scores", features.rfm_tertile_scores, features.RFM_TERTILE_SCORES_SQL),
    ("encode_categories", features.encode_categories, features.ENCODE_CATEGORIES_SQL),
    ("churn_feature_table", features.churn_feature_table, features.CHURN_FEATURE_TABLE_SQL),
    ("churn_labels", features.churn_labels, features.CHURN_LABELS_SQL),
    ("churn_rate", features.churn_rate, features.CHURN_RATE_SQL),
    ("churn_training_set", features.churn_training_set, features.CHURN_TRAINING_SET_SQL),
    ("seasonal_baskets", rules.seasonal_baskets, rules.SEASONAL_BASKETS_SQL),
    ("basket_stats", rules.basket_stats, rules.BASKET_STATS_SQL),
    ("frequent_itemsets", rules.frequent_itemsets, rules.FREQUENT_ITEMSETS_SQL),
    ("seasonal_rules_job", rules.seasonal_rules, rules.SEASONAL_RULES_SQL),
    ("rule_metrics", rules.rule_metrics, rules.RULE_METRICS_SQL),
    ("top_rules", rules.top_rules, rules.TOP_RULES_SQL),
    ("rule_edges", rules.rule_edges, rules.RULE_EDGES_SQL),
    ("seasonal_rule_summary", rules.seasonal_rule_summary, rules.SEASONAL_RULE_SUMMARY_SQL),
    ("item_correlation", rules.item_correlation, rules.ITEM_CORRELATION_SQL),
    ("season_specific_bundles", rules.season_specific_bundles, rules.SEASON_SPECIFIC_BUNDLES_SQL),
    ("subcategory_rules", rules.subcategory_rules, rules.SUBCATEGORY_RULES_SQL),
    ("activity_overview", quality.activity_overview, quality.ACTIVITY_OVERVIEW_SQL),
    ("customer_value_histogram", rfm.customer_value_histogram, rfm.CUSTOMER_VALUE_HISTOGRAM_SQL),
    ("cohort_retention", cohorts.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    ("purchase_gaps", cohorts.purchase_gaps, cohorts.PURCHASE_GAPS_SQL),
    ("clean_sales_lines_job", lines.clean_sales_lines_job, lines.CLEAN_SALES_LINES_SQL),
    ("sales_revisions", lines.sales_revisions, lines.SALES_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(query(spark, base), base, sql, rel=1e-7, abs_=1e-7) > 0
