"""Tests that revised rules are published atomically with the tables built from them."""

from footfall.plans.restatement import REVISED_RULES, restate_under_rules
from footfall.reports.attribution import order_touch_attribution
from footfall.rules import DEFAULT_RULES
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.model import open_star
from footfall.star.semantic import query_measures
from tests.support import at, collect_sorted_rows, write_shop_tables, written_plans


def test_restatement_publishes_rules_and_tables_atomically(
    spark, tmp_path, stop_at_publish
):
    noon = at("2014-06-01 12:00")
    shop = write_shop_tables(
        tmp_path / "shop",
        website_sessions=[(1, noon, 5, 0, "newsletter"), (2, noon, 6, 0, "Newsletter")],
        website_pageviews=[
            (1, noon, 1, "/item/moon-lander"),
            (2, at("2014-06-01 12:01:00"), 1, "/cart"),
            (3, noon, 2, "/help/item/1"),
            *[(4, at("2014-06-01 12:00:59"), 2, "/Item/kite")] * 2,
        ],
        shop_orders=[(1, noon, 1, 5)],
    )
    target = str(tmp_path / "star")

    def read_rules_and_measures():
        star = open_star(spark, target)
        return star.rules, collect_sorted_rows(
            query_measures(
                star, ["bounced_sessions", "product_sessions"], [TRAFFIC_SOURCE]
            )
        )

    with stop_at_publish(2):
        restate_under_rules(spark, shop, target)
    assert read_rules_and_measures() == (DEFAULT_RULES, [("other", 0, 0)])

    assert collect_sorted_rows(restate_under_rules(spark, shop, target)) == [
        ("other", "email", 1, 1, 1, 1, 0, 0, 0, 1),
        ("other", "other", 1, 0, 1, 0, 0, 1, 0, 0),
    ]
    assert read_rules_and_measures() == (
        REVISED_RULES,
        [("email", 0, 1), ("other", 1, 0)],
    )
    assert "email" in {
        row[0] for row in order_touch_attribution(spark, target).collect()
    }


def test_sessions_are_shuffled_once_for_both_rule_sets(spark, tmp_path):
    session_row = (1, None, 5, 0, "newsletter", "spring", "banner")
    shop = write_shop_tables(tmp_path / "shop", website_sessions=[session_row] * 2)
    target = tmp_path / "star"
    with written_plans() as plans:
        restate_under_rules(spark, shop, str(target))
    assert "".join(plans).count("partial_first(utm_content") == 1
    for release, source in ((1, "other"), (2, "email")):
        rollup_df = open_star(spark, str(target), release=release).rollup
        assert collect_sorted_rows(rollup_df.select(TRAFFIC_SOURCE, "utm_content")) == [
            (source, "banner")
        ]
