"""Register the star schema as named SQL views for analysts and validate it with SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal
from footfall.functions.numbers import rounded_percent
from footfall.operators.frames import union_all, deduplicate_by_key
from footfall.plans.build import build_star
from footfall.scratch import new_scratch_path
from footfall.sources.csv_lines import latest_rows, parse_lines
from footfall.sources.layer import Layer
from footfall.sources.schemas import SESSIONS
from footfall.sources.tables import read_landing
from footfall.sources.views import VIEW_REGISTRY_LOCK
from footfall.star.facts import SESSION_ID, build_session_facts
from footfall.star.model import FACT_SESSIONS, STAR_TABLES, read_rules

# Each statement returns (metric name, subject, value) rows.
VALIDATION_STATEMENTS = (
    *(f"SELECT 'row_count', '{name}', count(*) FROM {name}" for name in STAR_TABLES),
    "SELECT 'first_pageviews', 'all', count(*) FROM fact_pageviews WHERE is_first_pageview = 1",
    f"""
    SELECT stack(2,
        'source_rows', source, double(source_rows),
        'source_pct', source, {rounded_percent("source_rows", "all_rows")})
    FROM (
        SELECT traffic_source_type AS source, count(*) AS source_rows,
            sum(count(*)) OVER () AS all_rows
        FROM fact_website_sessions GROUP BY traffic_source_type
    )
    """,
    f"""
    WITH sessions AS (SELECT DISTINCT website_session_id FROM fact_website_sessions),
    counts AS (
        SELECT count(website_session_id) AS sessions, 0 AS orders FROM sessions
        UNION ALL
        SELECT 0, count(DISTINCT order_id)
        FROM fact_orders LEFT SEMI JOIN sessions USING (website_session_id)
    )
    SELECT stack(3,
        'total_sessions', 'all', double(sessions),
        'total_orders', 'all', double(orders),
        'conversion_rate_pct', 'all', {rounded_percent("orders", "sessions")})
    FROM (SELECT sum(sessions) AS sessions, sum(orders) AS orders FROM counts)
    """,
)


def star_sql_tables(
    spark: SparkSession, raw: str, target: str | None = None, landing: str | None = None
) -> DataFrame:
    """Publish the star schema as SQL views and validate it before and after a session upsert.

    The ``built`` state follows a full build. For ``updated``, only the session fact table changes:
    it is deduplicated by id, then upserted with the latest valid record per id from ``landing``
    (default: ``raw``). The views remain registered in the Spark session; later sessions can get
    them through ``run_sql`` or ``Layer.register_views`` without a rebuild.
    """
    target = target or new_scratch_path(spark, "star")
    build_star(spark, raw, target)
    layer = Layer(spark, target)
    build_validation = _validate_layer(layer, "built")

    session_updates = latest_rows(
        parse_lines(read_landing(spark, landing or raw), SESSIONS), SESSIONS
    )
    layer.replace(FACT_SESSIONS, deduplicate_by_key(layer.read(FACT_SESSIONS)))
    layer.upsert(
        FACT_SESSIONS,
        build_session_facts(session_updates, read_rules(layer)),
        [SESSION_ID],
    )
    layer.publish()
    return build_validation.unionByName(_validate_layer(layer, "updated"))


def run_validation_queries(spark: SparkSession) -> DataFrame:
    """Run the validation statements against the views registered in the Spark session."""
    return union_all(
        spark.sql(statement)
        .toDF("figure", "subject", "value")
        .selectExpr(
            "figure", "subject", "cast(value AS decimal(20, 2)) AS figure_value"
        )
        for statement in VALIDATION_STATEMENTS
    )


def _validate_layer(layer: Layer, state: str) -> DataFrame:
    with VIEW_REGISTRY_LOCK:
        layer.register_views()
        return run_validation_queries(layer.spark).selectExpr(
            f"{literal(state)} AS state", "*"
        )
