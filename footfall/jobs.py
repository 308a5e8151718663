"""Job registry. Each job takes a SparkSession and a source location and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.models import forecast, journeys, propensity, segments
from footfall.plans import (
    build,
    erasure,
    extracts,
    incremental,
    load,
    merges,
    report_model,
    restatement,
    sql_tables,
    warehouse,
)
from footfall.quality import consistency, uploads
from footfall.quality import raw as raw_checks
from footfall.quality import star as star_checks
from footfall.reports import (
    attribution,
    commerce,
    conversion,
    estimates,
    funnel,
    navigation,
    paths,
    search,
    slicing,
    trends,
    users,
)
from footfall.sources import csv_files, csv_lines, layer
from footfall.star import dimensions, facts, rollup
from footfall.streaming import ingest, sales
from footfall.streaming import traffic as live_traffic

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Warehouse": (
        csv_files.stage_uploads,
        load.load_raw,
        raw_checks.check_raw_layer,
        build.build_star,
        star_checks.validate_star,
        report_model.refresh_report_model,
        warehouse.refresh_warehouse,
        sql_tables.star_sql_tables,
        layer.run_sql,
    ),
    "Uploads": (
        csv_lines.csv_scan_crlf,
        csv_lines.csv_scan_lf_quoted,
        csv_lines.csv_orders_typed,
        load.csv_quarantine,
        uploads.csv_header_check,
        uploads.dq_upload_conflicts,
    ),
    "Updates and extracts": (
        incremental.refresh_incremental,
        restatement.restate_under_rules,
        merges.upsert_sessions,
        merges.restate_order_months,
        merges.add_pageviews,
        extracts.dedupe_raw_tables,
        extracts.sample_sessions,
    ),
    "Retention": (erasure.erase_expired_users, erasure.superseded_folders),
    "Star tables": (
        dimensions.dim_product,
        facts.fact_website_sessions,
        facts.fact_pageviews,
        facts.fact_orders,
        facts.fact_order_items,
        facts.fact_refunds,
        rollup.session_rollup,
        report_model.daily_summary,
    ),
    "Checks of the raw tables": (
        raw_checks.dq_null_profile,
        raw_checks.dq_expected_nulls,
        raw_checks.dq_date_range,
        raw_checks.dq_preview,
        consistency.dq_orphan_keys,
        consistency.dq_order_totals,
        consistency.dq_refunds,
        consistency.dq_repeat_flag,
        consistency.dq_late_pageviews,
    ),
    "Checks of the star": (
        star_checks.val_star_counts,
        star_checks.val_source_distribution,
        star_checks.val_page_order,
        star_checks.val_conversion_rate,
        star_checks.val_order_tracking,
    ),
    **report_model.DASHBOARD_PAGES,
    "Slicing": (
        slicing.semantic_model_query,
        slicing.report_filter,
        slicing.kpi_cards_date_range,
        slicing.kpi_slicer_totals,
    ),
    "Funnel and campaigns": (
        funnel.largest_drop_off,
        funnel.funnel_strict,
        funnel.funnel_trend_by_dimension,
        conversion.lander_ab_test,
        conversion.top_campaigns,
        search.organic_keywords,
        attribution.order_touch_attribution,
    ),
    "Trends": (
        conversion.sessions_dim_date,
        conversion.sessions_dim_hour,
        trends.traffic_anomalies,
        trends.conversion_change_causes,
        trends.product_launch_impact,
    ),
    "Navigation": (
        navigation.pageviews_by_page_type,
        navigation.page_transitions,
        navigation.page_dwell_and_exits,
        paths.top_session_paths,
        navigation.runaway_sessions,
        navigation.visits_by_inactivity,
    ),
    "Sales": (
        commerce.orders_session_context,
        commerce.orders_items_product,
        commerce.revenue_month_source,
        commerce.product_month_performance,
        commerce.product_cross_sell,
        commerce.refund_maturity,
    ),
    "Users": (
        users.user_cohort_retention,
        users.user_lifetime_value,
        users.rolling_active_users,
    ),
    "Estimates": (
        estimates.approx_users,
        estimates.users_from_sketches,
        estimates.approx_audience_overlap,
        estimates.approx_session_time_quantiles,
        estimates.approx_frequent_urls,
    ),
    "Models": (
        journeys.page_conversion_chance,
        journeys.source_removal_effect,
        propensity.conversion_propensity,
        propensity.score_sessions,
        forecast.daily_sessions_forecast,
        segments.user_segments,
    ),
    "Streams": (
        csv_files.append_uploads,
        ingest.stream_load_raw,
        ingest.stream_fact_sessions,
        live_traffic.stream_hourly_traffic,
        live_traffic.stream_session_progress,
        live_traffic.stream_abandoned_carts,
        sales.stream_session_orders,
        sales.stream_daily_net_revenue,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
