"""Behavioural user segmentation for retention campaigns."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.operators.kmeans import fit_centroids, nearest_centroid_expr
from footfall.scratch import materialize, new_scratch_path
from footfall.sources.layer import Layer
from footfall.star.model import StarSource, open_star
from footfall.star.rollup import roll_up

SEGMENTS_TABLE = "segments"

BEHAVIOUR_AGGREGATES = {
    "sessions": "count(*)",
    "orders": "sum(orders)",
    "mobile_share": "count_if(device_type = 'mobile') / count(*)",
    "campaign_share": "count_if(has_campaign) / count(*)",
}
FEATURE_COLUMNS = ["log_sessions", "log_orders", "mobile_share", "campaign_share"]


def user_segments(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Return each user's behaviour metrics and k-means segment.

    Segment sizes and feature means are published to ``target``. Most users have the same features
    as many others, so k-means runs on the distinct feature vectors, weighted by user count.
    """
    users = materialize(
        roll_up(open_star(spark, source), ["orders"])
        .filter("user_id IS NOT NULL")
        .selectExpr("*", "utm_campaign IS NOT NULL AS has_campaign")
        .groupBy("user_id")
        .agg(*named_columns(**BEHAVIOUR_AGGREGATES)),
        "users",
    ).selectExpr(
        "*", "ln(1 + sessions) AS log_sessions", "ln(1 + orders) AS log_orders"
    )
    points = materialize(
        users.groupBy(FEATURE_COLUMNS).agg(*named_columns(weight="count(*)")),
        "user-points",
    )
    segment = named_columns(
        segment=nearest_centroid_expr(
            FEATURE_COLUMNS, fit_centroids(points, FEATURE_COLUMNS, segments)
        )
    )

    feature_means = {
        feature: f"sum({feature} * weight) / sum(weight)" for feature in FEATURE_COLUMNS
    }
    layer = Layer(spark, target or new_scratch_path(spark, SEGMENTS_TABLE))
    layer.replace(
        SEGMENTS_TABLE,
        points.groupBy(segment).agg(
            *named_columns(users="sum(weight)", **feature_means)
        ),
    )
    layer.publish()
    return users.select("user_id", *BEHAVIOUR_AGGREGATES, *segment)
