"""Registry of the batch jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard.plans.analytics import audits, earnings, estimates, months
from tallyard.plans.history import adjustments, runs
from tallyard.plans.matching import crosswalk, enrichment, families, views
from tallyard.plans.models import adjusted_rates, forecast
from tallyard.plans.payouts import ledger, referrals
from tallyard.plans.quality import crm_checks, rejects, warehouse_checks
from tallyard.plans.reporting import document, kpis, latest, past_loads
from tallyard.plans.staging import loads
from tallyard.plans.values import amounts, crm_fields

_JOBS = (
    loads.nightly_full_refresh,
    loads.stage_commission_items,
    loads.stage_referral_payments,
    loads.stage_adjustment_items,
    loads.stage_crm_agency,
    loads.stage_crm_agency_company_identifier,
    loads.stage_crm_commission_account,
    loads.stage_crm_company,
    loads.stage_crm_strategist,
    loads.stage_crm_supplier,
    loads.catalog_added_object,
    loads.catalog_filtered_relationship,
    document.nightly_report_document,
    amounts.normalize_item_values,
    amounts.normalize_referral_amounts,
    amounts.parse_adjustment_amounts,
    amounts.capped_value_monitor,
    crm_fields.crm_flatten_records,
    crm_fields.crm_normalize_timestamps,
    crm_fields.crm_normalize_by_name,
    crm_checks.crm_page_completeness,
    crm_checks.crm_schema_drift,
    crm_checks.crm_primary_key_check,
    crm_checks.crm_outdated_records,
    crm_checks.crm_dangling_references,
    rejects.warehouse_rejects,
    rejects.crm_rejects,
    rejects.extract_row_conservation,
    warehouse_checks.warehouse_repeated_ids,
    warehouse_checks.warehouse_orphan_keys,
    warehouse_checks.run_window_status,
    warehouse_checks.text_width_profile,
    crosswalk.crm_id_crosswalk,
    crosswalk.account_match_suggestions,
    enrichment.enriched_items_corrected,
    enrichment.crm_match_coverage,
    enrichment.crm_ownership_mismatch,
    families.crm_account_hierarchy,
    families.customer_identity_clusters,
    views.formatted_items_view,
    views.enriched_items_view,
    views.join_fanout_overstatement,
    kpis.load_kpi_trend,
    latest.latest_load_report,
    latest.latest_load_summary,
    past_loads.load_metrics_history,
    past_loads.load_volume_drops,
    past_loads.execution_log_summary,
    adjustments.superseded_adjustments,
    runs.run_history_backfill,
    runs.staging_snapshot_diff,
    ledger.unified_commission_ledger,
    ledger.agency_payout_statements,
    referrals.referral_reconciliation,
    referrals.referral_agency_flows,
    referrals.referral_networks,
    audits.chargeback_matching,
    audits.duplicate_payment_suspects,
    audits.commission_rate_outliers,
    audits.item_balance_audit,
    earnings.supplier_product_rollup,
    earnings.top_reps_per_run,
    estimates.approx_active_accounts,
    estimates.approx_commission_quantiles,
    estimates.approx_heavy_keys,
    months.account_month_variance,
    months.missing_commission_gaps,
    months.supplier_payment_lag,
    adjusted_rates.adjusted_rate_model,
    forecast.account_commission_forecast,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
