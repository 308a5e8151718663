"""The refresh of everything that the dashboard's four pages read."""

from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import CheckFailed, require_equal, require_separate_paths
from footfall.functions.columns import case_when, literal, sql_literals, named_columns
from footfall.operators.frames import union_all
from footfall.quality.star import val_conversion_rate
from footfall.reports import conversion, funnel, traffic
from footfall.scratch import new_scratch_path, staged
from footfall.session import run_concurrently
from footfall.sources.layer import Layer
from footfall.star.dimensions import build_lookup_tables
from footfall.star.model import (
    FACT_ITEMS,
    FACT_ORDERS,
    FACT_REFUNDS,
    FACT_SESSIONS,
    SESSION_TABLE,
    Star,
    StarSource,
    open_star,
)
from footfall.star.rollup import roll_up, get_pageview_metrics
from footfall.star.semantic import query_measures

# The facts of which a report takes one row per id, and the session figures that come from each.
_METRICS_BY_FACT = {
    FACT_SESSIONS: (),
    FACT_ORDERS: ("orders", "converted", "revenue_usd", "profit_usd"),
    FACT_ITEMS: ("order_items",),
    FACT_REFUNDS: ("refunds_usd",),
}

_DAILY_KEY = ("session_date", "traffic_source_type", "device_type", "is_repeat_session")


def daily_summary(spark: SparkSession, source: StarSource) -> DataFrame:
    """Counts that add up, by day, traffic source, device and session type."""
    counts = [
        "sessions",
        "bounced_sessions",
        "engaged_sessions",
        "pageviews",
        "orders",
        "converted_sessions",
    ]
    return query_measures(open_star(spark, source), counts, _DAILY_KEY)


# The reports on each page. Each is stored under the name of its function.
DASHBOARD_PAGES = {
    "Traffic overview": (
        traffic.kpi_traffic,
        traffic.kpi_traffic_mom_py,
        traffic.sessions_by_device,
        traffic.sessions_by_source,
        traffic.sessions_month_source,
        traffic.sessions_month_type,
        traffic.paid_search_share_trend,
    ),
    "Traffic analytics": (
        traffic.source_quality,
        traffic.new_session_pct_by_source,
        traffic.source_month_heatmap,
    ),
    "Funnel overview": (
        conversion.kpi_conversion,
        conversion.kpi_conversion_mom_py,
        funnel.funnel_overall,
        conversion.cvr_month_device,
        conversion.cvr_bounce_by_source,
        conversion.cvr_by_entry_page,
    ),
    "Funnel analytics": (
        conversion.cvr_by_hour_period,
        funnel.funnel_by_source,
        conversion.daily_performance,
        conversion.pageviews_converted_vs_not,
        conversion.cvr_source_device,
    ),
}


def refresh_report_model(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Replace the lookups, the session table and all page tables; return the daily summary.

    Pageviews and orders are shuffled once, into the one-row-per-session table, and the page tables
    are made from that. The old tables stay current until the new ones are complete and their
    conversion rate agrees with the star's. Any report can take the target as its source. A star in
    which rows of one id differ is refused.
    """
    star = open_star(spark, source)
    layer = Layer(spark, target or new_scratch_path(spark, "report-model"))
    require_separate_paths(star.location, layer.uri)
    facts = {
        name: figures for name, figures in _METRICS_BY_FACT.items() if star.has(name)
    }
    sessions = roll_up(
        star, [*get_pageview_metrics(star.rules), *chain(*facts.values())]
    )
    layer.replace_all(
        {
            SESSION_TABLE: sessions.drop("http_referer"),
            "star_conversion": val_conversion_rate(spark, star),
            "star_versions": _count_conflicting_ids(star, facts),
            **build_lookup_tables(spark, star.rules),
        }
    )
    if conflicts := dict(layer.read("star_versions").collect()):
        raise CheckFailed(
            f"Some ids come in differing versions, {conflicts}, and a report would pick among them"
            " by chance. Load with latest_only, or merge the corrections."
        )

    _write_dashboard_pages(
        layer, star.with_tables({SESSION_TABLE: layer.read(SESSION_TABLE)})
    )

    cards = layer.read("kpi_conversion").first()
    expected = layer.read("star_conversion").first()
    require_equal(
        "Orders and sessions behind the conversion rate",
        (cards.orders, cards.sessions),
        (expected.total_orders, expected.total_sessions),
    )
    layer.publish(
        source=star.location, source_release=star.release, rules=star.rules.to_json()
    )
    return layer.read("daily_summary")


def _count_conflicting_ids(star: Star, facts: Iterable[str]) -> DataFrame:
    """For each fact that has any, the number of ids whose rows differ."""
    rows = union_all(
        star.table(name).selectExpr(
            f"{literal(name)} AS fact",
            f"{star.table(name).columns[0]} AS id",
            "xxhash64(*) AS hash",
        )
        for name in facts
    )
    ids = (
        rows.dropna()
        .groupBy("fact", "id")
        .agg(*named_columns(differs="min(hash) != max(hash)"))
    )
    return ids.filter("differs").groupBy("fact").count()


def _write_dashboard_pages(layer: Layer, star: Star) -> None:
    """Only users need single sessions. All other tables share one pass over them."""
    counts_users = (traffic.kpi_traffic, traffic.kpi_traffic_mom_py)
    with staged(_preaggregate_sessions(star)) as groups:
        grouped = star.with_tables({SESSION_TABLE: groups})

        def write(report: Callable[..., DataFrame]) -> None:
            source = star if report in counts_users else grouped
            layer.replace(report.__name__, report(layer.spark, source))

        run_concurrently(
            layer.spark, write, [*chain(*DASHBOARD_PAGES.values()), daily_summary]
        )


def _preaggregate_sessions(star: Star) -> DataFrame:
    """The sessions summed up by all that the pages tell apart, which bounds the rows per day."""
    first_hours = reversed([first for first, _ in star.rules.hour_periods])
    entry_urls = sql_literals(url for url, _ in star.rules.entry_pages)
    coarser = named_columns(
        session_hour=case_when(
            (f"session_hour >= {first}", first) for first in first_hours
        ),
        landing_url=f"if(landing_url IN ({entry_urls}), landing_url, NULL)",
    )
    reached = (f"reached_{page}" for page in star.rules.funnel_columns)
    sums = {name: f"sum({name})" for name in ("pageviews", "session_seconds", "orders")}
    groups = star.rollup.groupBy(
        *_DAILY_KEY, *coarser, "bounced", "engaged", *reached, "converted"
    )
    return groups.agg(*named_columns(session_count="count(*)", **sums))
