"""Evaluate the trained models on held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.models import forecast, propensity
from footfall.models.segments import SEGMENTS_TABLE, user_segments
from footfall.operators.frames import create_local_df
from footfall.sources.layer import Layer
from footfall.star.model import FACT_ORDERS, FACT_SESSIONS, open_star
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_sorted_rows,
    write_shop_tables,
)


def test_propensity_beats_device_baseline_without_label_leakage(
    spark, generated_shop, tmp_path
):
    star = open_star(spark, generated_shop)
    model_path = str(tmp_path)
    scores_df = propensity.conversion_propensity(spark, star, model_path)
    reported_loss = Layer(spark, model_path).read(propensity.LOG_LOSS_TABLE).first()
    losses = [
        -math.log(prob if converted else 1 - prob)
        for _, converted, prob in scores_df.collect()
    ]
    assert reported_loss.model == pytest.approx(np.mean(losses))
    assert reported_loss.model < reported_loss.baseline

    ids_df = scores_df.select("website_session_id")
    rescored_df = propensity.score_sessions(spark, star, model_path).join(
        ids_df, "website_session_id"
    )
    assert_same_rows(rescored_df.collect(), scores_df.collect())

    past_orders_df = star.orders.join(ids_df, "website_session_id", "left_anti").to(
        star.orders.schema
    )
    past_only_scores_df = propensity.conversion_propensity(
        spark, star.with_tables({FACT_ORDERS: past_orders_df})
    )
    assert_same_rows(
        past_only_scores_df.drop("converted").collect(),
        scores_df.drop("converted").collect(),
    )


def test_propensity_falls_back_to_device_rate_with_uninformative_features(
    spark, tmp_path
):
    rng = random.Random(2)
    scoring_start = at("2015-01-01")
    sessions = [
        (key, at("2014-01-01"), 1, 0, f"ad {rng.randrange(30)}") for key in range(998)
    ]
    shop = write_shop_tables(
        tmp_path,
        website_sessions=[
            *sessions,
            (-1, scoring_start),
            (-2, scoring_start, *[None] * 5, "tv"),
        ],
        shop_orders=[(key, None, key) for key in range(99)],
    )
    scores_df = propensity.conversion_propensity(spark, shop)
    assert collect_sorted_rows(scores_df) == [(-2, False, 0.5), (-1, False, 0.1)]


def test_propensity_final_fit_includes_holdout_sessions(spark, tmp_path):
    ids_df = spark.range(3_000).toDF("website_session_id")
    holdout_ids = [
        key for (key,) in ids_df.where(propensity.HOLDOUT_CONDITION).take(60)
    ]
    source_by_session = {
        key: "ad" if key % 2 else "feed" for key in range(3_000)
    } | dict.fromkeys(holdout_ids, "mail")
    sessions = [
        (key, at("2014-01-01"), 1, 0, source)
        for key, source in source_by_session.items()
    ]
    shop = write_shop_tables(
        tmp_path,
        website_sessions=[*sessions, (-1, at("2015-01-01"), 1, 0, "mail")],
        shop_orders=[
            (key, None, key)
            for key in source_by_session
            if key % 10 in (0, 1, 3, 5, 7) or key in holdout_ids
        ],
    )
    assert propensity.conversion_propensity(spark, shop).first().probability > 0.8


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_propensity_scores_every_session_in_scoring_period(spark, request, shop):
    shop = request.getfixturevalue(shop)
    in_open_unit_interval = "probability > 0 AND probability < 1"
    scores_df = propensity.conversion_propensity(spark, shop).where(
        in_open_unit_interval
    )
    expected_sql = """SELECT website_session_id, count(order_id) > 0 AS converted
        FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
        WHERE s.created_at >= '2015-01-01' GROUP BY ALL"""
    assert_matches_sql(scores_df.drop("probability"), expected_sql, shop)


def test_forecast_beats_last_week_baseline_without_data_leakage(
    spark, generated_shop, tmp_path
):
    star = open_star(spark, generated_shop)
    forecast_df = forecast.daily_sessions_forecast(spark, star, str(tmp_path))
    errors = Layer(spark, tmp_path).read(forecast.FORECAST_ERRORS_TABLE).first()
    april_count = (
        star.sessions.where("session_date_key DIV 100 = 201504").distinct().count()
    )
    assert tuple(
        forecast_df.selectExpr("count(*)", "sum(actual_sessions)").first()
    ) == (6 * 30, april_count)
    assert errors.forecast < errors.baseline

    past_only_star = star.with_tables(
        {FACT_SESSIONS: star.sessions.where("session_date < '2015-04-01'")}
    )
    past_only_forecast_df = forecast.daily_sessions_forecast(spark, past_only_star)
    assert_same_rows(
        collect_sorted_rows(past_only_forecast_df.drop("actual_sessions")),
        collect_sorted_rows(forecast_df.drop("actual_sessions")),
    )


@pytest.mark.parametrize(
    ("peak", "strays"), [(4, []), (10**6, [(date(1970, 1, 1), "small", 1)])]
)
def test_forecast_recovers_trend_and_seasonality_despite_spikes_and_outages(
    spark, peak, strays
):
    days = pd.date_range("2012-01-01", "2015-11-30")
    seasonality = np.where(days.weekday > 4, 0.6, 1) * np.where(
        days.month == 11, 1.3, 1
    )
    true_counts = (500 + np.arange(len(days))) * seasonality
    history = (
        pd.DataFrame({"large": true_counts, "small": true_counts / 10}, days.date)
        .iloc[:-30]
        .copy()
    )
    history.iloc[-3] *= peak
    history.iloc[-9] = 0
    rows = [(*key, round(count)) for key, count in history.stack().items()] + strays
    schema = "session_date date, traffic_source_type string, sessions long"
    forecast_rows = collect_sorted_rows(
        forecast.forecast_from_counts(
            create_local_df(spark, rows, schema), date(2015, 11, 1), 30
        )
    )
    assert [row[3] for row in forecast_rows] == pytest.approx(
        [*true_counts[-30:], *true_counts[-30:] / 10], rel=0.03
    )


def compute_april_errors(spark, history):
    rows = [(*key, round(count)) for key, count in history.stack().items() if count]
    schema = "session_date date, traffic_source_type string, sessions long"
    forecast_df = forecast.forecast_from_counts(
        create_local_df(spark, rows, schema), date(2015, 4, 1), 30
    )
    mae_exprs = (
        f"avg(abs({kind}_sessions - actual_sessions))"
        for kind in ("forecast", "baseline")
    )
    return forecast_df.selectExpr(*mae_exprs).first()


@pytest.mark.parametrize("noise", [1.5, 10])
@pytest.mark.parametrize("factor", [0, 2])
def test_forecast_adapts_to_level_shift(spark, factor, noise):
    days = pd.date_range("2013-01-01", "2015-04-30").date
    counts = np.random.default_rng(1).normal(100, noise, (len(days), 2))
    history = pd.DataFrame(counts, days, ["changing", "steady"])
    history.loc[days >= date(2015, 3, 22), "changing"] *= factor
    error, baseline_error = compute_april_errors(spark, history)
    assert error <= 1.1 * baseline_error


def test_forecast_learns_seasonality_from_old_history(spark):
    old_days = pd.date_range("1995", "2000")
    recent_days = pd.date_range("2014-06", "2015-04-30")
    days = old_days.append(recent_days)
    history = pd.DataFrame({"only": np.where(days.month == 4, 1200, 1000)}, days.date)
    error, baseline_error = compute_april_errors(spark, history)
    assert error < baseline_error / 10


@pytest.mark.parametrize("days_before", [[], [1], [9_000], [400, 3, 3]])
def test_forecast_handles_sparse_history(spark, tmp_path, days_before):
    sessions = [
        (key, at("2015-04-01") - timedelta(days))
        for key, days in enumerate(days_before)
    ]
    unseen_source_session = (-1, at("2015-04-02"), 1, 0, "socialbook")
    shop = write_shop_tables(
        tmp_path, website_sessions=[*sessions, unseen_source_session, (-2, None)]
    )
    rows = collect_sorted_rows(forecast.daily_sessions_forecast(spark, shop))
    expected_days = [date(2015, 4, day) for day in range(1, 31)] if days_before else []
    assert [row[:3] for row in rows] == [("direct", day, 0) for day in expected_days]
    assert all(0 <= row[3] < 2 for row in rows)


def test_segments_are_compact_and_stable(spark, generated_shop, tmp_path):
    users = user_segments(spark, generated_shop, str(tmp_path)).toPandas()
    counts = users[["sessions", "orders"]]
    shares = users[["mobile_share", "campaign_share"]]
    features = np.c_[np.log1p(counts), shares]
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[users.index, users.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    sizes = users.segment.value_counts()
    expected = [
        (segment, sizes[segment], *centroid)
        for segment, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(Layer(spark, tmp_path).read(SEGMENTS_TABLE).collect(), expected)


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_every_user_has_segment_and_expected_features(spark, request, shop):
    shop = request.getfixturevalue(shop)
    expected_sql = """SELECT user_id, count(*) AS sessions, sum(coalesce(n, 0))::BIGINT AS orders,
            count(*) FILTER (lower(device_type) = 'mobile') / count(*) AS mobile_share,
            count(utm_campaign) / count(*) AS campaign_share
        FROM (SELECT DISTINCT * FROM website_sessions WHERE user_id IS NOT NULL)
        LEFT JOIN (
            SELECT website_session_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY 1)
            USING (website_session_id)
        GROUP BY user_id"""
    users_df = user_segments(spark, shop).where("segment BETWEEN 0 AND 4")
    assert_matches_sql(users_df.drop("segment"), expected_sql, shop)


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    sessions = [(1, None, 1), (2, None, 2), (3, None, 3), (4, None, 3)]
    shop = write_shop_tables(tmp_path, website_sessions=sessions)
    assert [row[-1] for row in collect_sorted_rows(user_segments(spark, shop))] == [
        0,
        0,
        1,
    ]
