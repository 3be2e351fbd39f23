"""Jobs paired with the reference SQL that states their result."""

from __future__ import annotations

from panier.plans import analytics as ana
from panier.plans import baskets, comparisons, customers
from panier.plans import dimensions as dims
from panier.plans import loads, refresh
from panier.plans import streams
from panier.plans import report as rep
from panier.plans import tickets as tix

PAIRS = {
    "incremental_report_refresh": (refresh.incremental_report_refresh, refresh.INCREMENTAL_REPORT_REFRESH_SQL),
    "household_profile": (customers.household_profile, customers.HOUSEHOLD_PROFILE_SQL),
    "club_uplift": (customers.club_uplift, customers.CLUB_UPLIFT_SQL),
    "like_for_like_prices": (comparisons.like_for_like_prices, comparisons.LIKE_FOR_LIKE_PRICES_SQL),
    "report_run_history": (loads.report_run_history, loads.REPORT_RUN_HISTORY_SQL),
    "ticket_load_reconciliation": (tix.ticket_load_reconciliation, tix.TICKET_LOAD_RECONCILIATION_SQL),
    "receipt_product_sets": (baskets.receipt_product_sets, baskets.RECEIPT_PRODUCT_SETS_SQL),
    "product_affinity": (baskets.product_affinity, baskets.PRODUCT_AFFINITY_SQL),
    "channel_migration": (comparisons.channel_migration, comparisons.CHANNEL_MIGRATION_SQL),
    "comparable_store_sales": (comparisons.comparable_store_sales, comparisons.COMPARABLE_STORE_SALES_SQL),
    "store_dimension": (dims.store_dimension, dims.STORE_DIMENSION_SQL),
    "card_households": (dims.card_households, dims.CARD_HOUSEHOLDS_SQL),
    "subscription_periods": (dims.subscription_periods, dims.SUBSCRIPTION_PERIODS_SQL),
    "app_identity": (dims.app_identity, dims.APP_IDENTITY_SQL),
    "app_active_months": (dims.app_active_months, dims.APP_ACTIVE_MONTHS_SQL),
    "app_usage_monthly": (dims.app_usage_monthly, dims.APP_USAGE_MONTHLY_SQL),
    "segment_scores": (dims.segment_scores, dims.SEGMENT_SCORES_SQL),
    "household_segment_months": (dims.household_segment_months, dims.HOUSEHOLD_SEGMENT_MONTHS_SQL),
    "segment_transitions": (dims.segment_transitions, dims.SEGMENT_TRANSITIONS_SQL),
    "segment_validity_intervals": (dims.segment_validity_intervals, dims.SEGMENT_VALIDITY_INTERVALS_SQL),
    "segment_snapshot_gaps": (dims.segment_snapshot_gaps, dims.SEGMENT_SNAPSHOT_GAPS_SQL),
    "active_households": (dims.active_households, dims.ACTIVE_HOUSEHOLDS_SQL),
    "club_members": (dims.club_members, dims.CLUB_MEMBERS_SQL),
    "club_membership_counts": (dims.club_membership_counts, dims.CLUB_MEMBERSHIP_COUNTS_SQL),
    "pass_holders": (dims.pass_holders, dims.PASS_HOLDERS_SQL),
    "pass_renewals": (dims.pass_renewals, dims.PASS_RENEWALS_SQL),
    "card_household_conflicts": (dims.card_household_conflicts, dims.CARD_HOUSEHOLD_CONFLICTS_SQL),
    "store_gln_conflicts": (dims.store_gln_conflicts, dims.STORE_GLN_CONFLICTS_SQL),
    "store_namesakes": (dims.store_namesakes, dims.STORE_NAMESAKES_SQL),
    "activity_interval_overlaps": (dims.activity_interval_overlaps, dims.ACTIVITY_INTERVAL_OVERLAPS_SQL),
    "sales_channel": (tix.sales_channel, tix.SALES_CHANNEL_SQL),
    "core_sale_lines": (tix.core_sale_lines, tix.CORE_SALE_LINES_SQL),
    "ticket_facts": (tix.ticket_facts, tix.TICKET_FACTS_SQL),
    "peripheral_excluded_revenue": (tix.peripheral_excluded_revenue, tix.PERIPHERAL_EXCLUDED_REVENUE_SQL),
    "receipt_lines_flat": (tix.receipt_lines_flat, tix.RECEIPT_LINES_FLAT_SQL),
    "receipt_latest_versions": (tix.receipt_latest_versions, tix.RECEIPT_LATEST_VERSIONS_SQL),
    "late_receipt_days": (tix.late_receipt_days, tix.LATE_RECEIPT_DAYS_SQL),
    "unknown_references_daily": (tix.unknown_references_daily, tix.UNKNOWN_REFERENCES_DAILY_SQL),
    "enrich_tickets": (rep.enrich_tickets, rep.ENRICH_TICKETS_SQL),
    "monthly_cells": (rep.monthly_cells, rep.MONTHLY_CELLS_SQL),
    "customer_label": (rep.customer_label, rep.CUSTOMER_LABEL_SQL),
    "revenue_change_drivers": (rep.revenue_change_drivers, rep.REVENUE_CHANGE_DRIVERS_SQL),
    "sales_cube": (rep.sales_cube, rep.SALES_CUBE_SQL),
    "monthly_region_kpis": (ana.monthly_region_kpis, ana.MONTHLY_REGION_KPIS_SQL),
    "store_revenue_rollup": (ana.store_revenue_rollup, ana.STORE_REVENUE_ROLLUP_SQL),
    "household_monthly_spend": (ana.household_monthly_spend, ana.HOUSEHOLD_MONTHLY_SPEND_SQL),
    "visit_frequency_distribution": (ana.visit_frequency_distribution, ana.VISIT_FREQUENCY_DISTRIBUTION_SQL),
    "top_growth_stores": (ana.top_growth_stores, ana.TOP_GROWTH_STORES_SQL),
    "own_brand_share_by_department": (ana.own_brand_share_by_department, ana.OWN_BRAND_SHARE_BY_DEPARTMENT_SQL),
    "returns_by_store_month": (ana.returns_by_store_month, ana.RETURNS_BY_STORE_MONTH_SQL),
    "reward_rate_by_channel": (ana.reward_rate_by_channel, ana.REWARD_RATE_BY_CHANNEL_SQL),
    "multi_store_households": (ana.multi_store_households, ana.MULTI_STORE_HOUSEHOLDS_SQL),
    "club_cohort_revenue": (ana.club_cohort_revenue, ana.CLUB_COHORT_REVENUE_SQL),
    "subscriber_spend_comparison": (ana.subscriber_spend_comparison, ana.SUBSCRIBER_SPEND_COMPARISON_SQL),
    "household_churn": (ana.household_churn, ana.HOUSEHOLD_CHURN_SQL),
    "household_first_visit": (ana.household_first_visit, ana.HOUSEHOLD_FIRST_VISIT_SQL),
    "rfm_scores": (ana.rfm_scores, ana.RFM_SCORES_SQL),
    "app_user_revenue_share": (ana.app_user_revenue_share, ana.APP_USER_REVENUE_SHARE_SQL),
    "program_overlap_monthly": (ana.program_overlap_monthly, ana.PROGRAM_OVERLAP_MONTHLY_SQL),
    "approx_top_barcodes": (ana.approx_top_barcodes, ana.APPROX_TOP_BARCODES_SQL),
    "receipt_validation": (loads.receipt_validation, loads.RECEIPT_VALIDATION_SQL),
    "load_ticket_facts": (loads.load_ticket_facts, loads.LOAD_TICKET_FACTS_SQL),
    "ticket_facts_upsert": (loads.ticket_facts_upsert, loads.TICKET_FACTS_UPSERT_SQL),
    "incremental_cells_refresh": (loads.incremental_cells_refresh, loads.INCREMENTAL_CELLS_REFRESH_SQL),
    "stream_ticket_facts": (streams.stream_ticket_facts, streams.STREAM_TICKET_FACTS_SQL),
    "stream_store_day_revenue": (streams.stream_store_day_revenue, streams.STREAM_STORE_DAY_REVENUE_SQL),
    "stream_app_active_months": (streams.stream_app_active_months, streams.STREAM_APP_ACTIVE_MONTHS_SQL),
}
