"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write files also take an ``output`` or ``warehouse`` directory. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir`` and log its path.
"""

from claimspan.plans.cohorts.exhaustion import benefit_exhaustion_report
from claimspan.plans.cohorts.exits import (
    cohort_exit_report,
    cohort_population_by_region,
    exit_curves_by_demographic,
    exit_curves_by_entry_week,
    industry_exit_gaps,
    regional_exit_report,
    regional_subgroup_exits,
    unbroken_stay_curve,
)
from claimspan.plans.evaluation.holdout import (
    compare_baselines,
    confusion_matrix,
    metrics_at_k,
    outreach_list,
    precision_recall_curve,
    threshold_sweep,
)
from claimspan.plans.features.model_table import (
    build_model_table,
    missing_feature_values,
    regional_model_table,
)
from claimspan.plans.features.spells import (
    attribute_changes,
    claimant_features,
    encode_categories,
    entry_week_repairs,
    impute_wages,
    label_balance,
    null_profile,
    spell_labels,
)
from claimspan.plans.features.spending import (
    spending_coverage,
    spending_lags,
    weekly_county_spending,
)
from claimspan.plans.loading.analysis import (
    build_analysis_table,
    refresh_all_tables,
    sample_claimants,
)
from claimspan.plans.loading.audits import (
    benefit_year_calendar,
    calendar_gaps,
    claim_sequences,
    conform_claims,
    latest_certification,
    new_batches,
    quarantine_claims,
    unreadable_claim_values,
    upsert_audit,
    weekly_grain_check,
)
from claimspan.plans.loading.claims import load_claims
from claimspan.plans.loading.named import named_warehouse
from claimspan.plans.loading.people import assign_person_ids
from claimspan.plans.loading.upkeep import compact_panel, csv_type_audit
from claimspan.plans.loading.wages import annual_wages, load_wages, wage_key_violations
from claimspan.plans.prediction.entrants import score_new_entrants
from claimspan.plans.prediction.models import (
    compare_models,
    forest_importance,
    forest_permutation_importance,
    forest_scores,
    logistic_coefficients,
    logistic_fit_summary,
    logistic_scores,
    regional_compare_models,
    tree_complexity,
    tree_nodes,
    tree_scores,
)
from claimspan.plans.prediction.saved import score_saved_models
from claimspan.plans.release.audits import (
    audited_suppression,
    release_differencing_audit,
    safe_release_update,
    suppression_audit,
)
from claimspan.plans.release.ledger import tracked_release
from claimspan.plans.release.models import (
    dummy_counts,
    logistic_release,
    model_release_package,
)
from claimspan.plans.release.package import (
    employer_payroll_release,
    fuzzy_median_pay,
    grouped_pay_release,
    masked_county_rates,
    release_package,
)
from claimspan.plans.release.protected import protected_table_release
from claimspan.plans.release.revisions import release_revisions
from claimspan.plans.release.tables import (
    biweekly_exit_rates,
    combine_small_groups,
    fuzzy_wage_quartiles,
    merged_wage_histogram,
    release_check,
    safe_exit_rates,
    safe_score_histogram,
    secondary_suppression,
    suppress_small_cells,
    two_way_suppression,
)
from claimspan.plans.trends.charts import (
    annotated_claimant_trend,
    chart_tables,
    county_rate_map,
    regional_chart_tables,
    regional_subgroup_charts,
)
from claimspan.plans.trends.estimates import (
    approx_industry_claimants,
    approx_pay_percentiles,
    sample_county_rates,
    sample_weekly_estimates,
)
from claimspan.plans.trends.peaks import (
    industry_change_after_peak,
    peak_weeks,
    regional_peak_weeks,
    regional_top_occupations,
    top_counties_at_peak,
)
from claimspan.plans.trends.reports import (
    cross_section_extract,
    cross_section_report,
    industry_code_frequencies,
    regional_cross_section_report,
    regional_subgroup_counts,
    stock_and_inflow,
    weekly_age_band_counts,
    weekly_demographic_profile,
    weekly_pay_quartiles,
)

__all__ = [
    "annotated_claimant_trend",
    "annual_wages",
    "approx_industry_claimants",
    "approx_pay_percentiles",
    "assign_person_ids",
    "attribute_changes",
    "audited_suppression",
    "benefit_exhaustion_report",
    "benefit_year_calendar",
    "biweekly_exit_rates",
    "build_analysis_table",
    "build_model_table",
    "calendar_gaps",
    "chart_tables",
    "claim_sequences",
    "claimant_features",
    "cohort_exit_report",
    "cohort_population_by_region",
    "combine_small_groups",
    "compact_panel",
    "compare_baselines",
    "compare_models",
    "conform_claims",
    "confusion_matrix",
    "county_rate_map",
    "cross_section_extract",
    "cross_section_report",
    "csv_type_audit",
    "dummy_counts",
    "employer_payroll_release",
    "encode_categories",
    "entry_week_repairs",
    "exit_curves_by_demographic",
    "exit_curves_by_entry_week",
    "forest_importance",
    "forest_permutation_importance",
    "forest_scores",
    "fuzzy_median_pay",
    "fuzzy_wage_quartiles",
    "grouped_pay_release",
    "impute_wages",
    "industry_change_after_peak",
    "industry_code_frequencies",
    "industry_exit_gaps",
    "label_balance",
    "latest_certification",
    "load_claims",
    "load_wages",
    "logistic_coefficients",
    "logistic_fit_summary",
    "logistic_release",
    "logistic_scores",
    "masked_county_rates",
    "merged_wage_histogram",
    "metrics_at_k",
    "missing_feature_values",
    "model_release_package",
    "named_warehouse",
    "new_batches",
    "null_profile",
    "outreach_list",
    "peak_weeks",
    "precision_recall_curve",
    "protected_table_release",
    "quarantine_claims",
    "refresh_all_tables",
    "regional_chart_tables",
    "regional_compare_models",
    "regional_cross_section_report",
    "regional_exit_report",
    "regional_model_table",
    "regional_peak_weeks",
    "regional_subgroup_charts",
    "regional_subgroup_counts",
    "regional_subgroup_exits",
    "regional_top_occupations",
    "release_check",
    "release_differencing_audit",
    "release_package",
    "release_revisions",
    "safe_exit_rates",
    "safe_release_update",
    "safe_score_histogram",
    "sample_claimants",
    "sample_county_rates",
    "sample_weekly_estimates",
    "score_new_entrants",
    "score_saved_models",
    "secondary_suppression",
    "spell_labels",
    "spending_coverage",
    "spending_lags",
    "stock_and_inflow",
    "suppress_small_cells",
    "suppression_audit",
    "threshold_sweep",
    "top_counties_at_peak",
    "tracked_release",
    "tree_complexity",
    "tree_nodes",
    "tree_scores",
    "two_way_suppression",
    "unbroken_stay_curve",
    "unreadable_claim_values",
    "upsert_audit",
    "wage_key_violations",
    "weekly_age_band_counts",
    "weekly_county_spending",
    "weekly_demographic_profile",
    "weekly_grain_check",
    "weekly_pay_quartiles",
]
