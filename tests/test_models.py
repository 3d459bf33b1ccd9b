"""Test model row coverage, holdout performance and the absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY
from shopsignal.functions.epoch_sql import floor_div
from shopsignal.models import classifiers, crawlers, forecast, groups, recommendations
from shopsignal.plans.items_sql import IS_VIEW
from shopsignal.plans.orders_sql import VALID_ORDER_EVENTS, ORDER_PAY_RECONCILIATION
from shopsignal.plans.shoppers_sql import CART_MATCHES
from shopsignal.plans.urls_sql import hit_counts, top_five
from shopsignal.sources.catalog import BEHAVIOR_EVENT_SCHEMA, read_table
from tests.support import assert_same_rows, create_df, add_seq, rows, sql, write_tables

EVENT_DAY = floor_div("event_time", SECONDS_PER_DAY)
SHOPPING_FILTER = """
    behavior IN ('pv', 'fav', 'cart', 'buy') AND user_id IS NOT NULL AND event_time IS NOT NULL"""

EXAMPLES_SQL = {
    classifiers.cart_purchase_propensity: f"""
        SELECT seq, user_id, item_id,
            {floor_div("cart_time", SECONDS_PER_DAY)} = (
                SELECT max({EVENT_DAY}) FROM behavior_events
                WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
            coalesce(next_buy_time - cart_time < 3600, false)::INTEGER
        FROM ({CART_MATCHES})""",
    classifiers.order_timeout_risk: f"""
        SELECT order_id, create_time,
            {floor_div("create_time", SECONDS_PER_DAY)} = (SELECT max({EVENT_DAY}) FROM {VALID_ORDER_EVENTS}),
            coalesce(pay_time >= create_time + 600, true)::INTEGER
        FROM ({ORDER_PAY_RECONCILIATION})
        WHERE creates > 0 AND coalesce(pay_time >= create_time + 60, true)""",
    classifiers.attacked_account_classifier: """
        SELECT user_id, user_id % 5 = 0, if(attacked IN (0, 1), attacked, NULL)
        FROM (SELECT DISTINCT user_id FROM login_events WHERE user_id IS NOT NULL)
        LEFT JOIN account_reviews USING (user_id)""",
}


def area_under_roc(scored_df):
    holdout = scored_df.where("held_out AND label IS NOT NULL").toPandas()
    is_positive = holdout.label == 1
    ranks = holdout.probability.rank()[is_positive]
    return (ranks.mean() - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def assert_same_probabilities(before_df, after_df, key):
    before, after = (
        dict(rows(df.select(key, "probability"))) for df in (before_df, after_df)
    )
    assert after
    assert after == pytest.approx(
        {row_id: before[row_id] for row_id in after}, abs=1e-6
    )


@pytest.mark.parametrize("query", EXAMPLES_SQL)
def test_classifiers_score_expected_examples(spark, data_dir, query):
    scored = rows(query(spark, data_dir))
    assert_same_rows([row[:-1] for row in scored], sql(data_dir, EXAMPLES_SQL[query]))
    assert all(0 <= row[-1] <= 1 for row in scored)


@pytest.mark.parametrize("query, least", list(zip(EXAMPLES_SQL, [0.65, 0.62, 0.92])))
def test_classifiers_meet_minimum_holdout_auc(spark, large_shop_dir, query, least):
    assert area_under_roc(query(spark, large_shop_dir)) >= least


def test_cart_score_ignores_events_at_or_after_cart_time(spark, shop_dir):
    events = read_table(spark, shop_dir, "behavior_events")
    carts = events.where("behavior = 'cart'").dropna()
    cutoff = sorted(event_time for (event_time,) in rows(carts.select("event_time")))[
        -50
    ]
    event_time = F.col("event_time")
    truncated_events = events.where(event_time < cutoff).union(
        carts.where(event_time == cutoff)
    )
    assert_same_probabilities(
        *map(classifiers.score_carts, (events, truncated_events)), "seq"
    )


def test_order_score_ignores_events_after_first_minute(spark, shop_dir):
    events = read_table(spark, shop_dir, "order_events")
    scored = classifiers.score_open_orders(events)
    cancelled = scored.where("held_out").select(
        -F.col("order_id"),
        "order_id",
        F.explode(F.lit(["cancel", "other"])),
        F.col("create_time") + 60,
    )
    same_day = cancelled.toDF(*events.columns).where(
        F.col("event_time") % SECONDS_PER_DAY >= 60
    )
    assert_same_probabilities(
        scored, classifiers.score_open_orders(events.union(same_day)), "order_id"
    )


def test_holdout_labels_do_not_affect_account_scores(spark, shop_dir):
    logins, reviews = (
        read_table(spark, shop_dir, name)
        for name in ("login_events", "account_reviews")
    )
    flipped = reviews.withColumn(
        "attacked", F.expr("if(user_id % 5 = 0, 1 - attacked, attacked)")
    )
    scores = (
        classifiers.score_accounts(logins, labels) for labels in (reviews, flipped)
    )
    assert_same_probabilities(*scores, "user_id")


def shopping_history(data_dir):
    """Return each user's items from before the holdout day, and their new items on that day."""
    events = sql(
        data_dir,
        f"""SELECT user_id, item_id, {EVENT_DAY} FROM behavior_events
            WHERE {SHOPPING_FILTER} AND item_id IS NOT NULL""",
    )
    holdout_day = max(day for _, _, day in events)
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for user, item, day in events:
        (train_items if day < holdout_day else holdout_items)[user].add(item)
    return train_items, {
        user: holdout_items[user] - train_items[user] for user in train_items
    }


def get_recommended_items(spark, data_dir):
    recs_by_user = defaultdict(list)
    ranked = recommendations.item_recommendations(spark, data_dir)
    for user, rank, item, score in sorted(rows(ranked)):
        assert rank == len(recs_by_user[user]) + 1
        recs_by_user[user].append((-score, item))
    assert all(entries == sorted(entries) for entries in recs_by_user.values())
    return {
        user: {item for _, item in entries} for user, entries in recs_by_user.items()
    }


def test_recommends_up_to_ten_unseen_items_per_user(spark, data_dir):
    train_items, _ = shopping_history(data_dir)
    all_items = set().union(*train_items.values())
    recs_by_user = get_recommended_items(spark, data_dir)
    assert recs_by_user.keys() <= train_items.keys()
    for user, seen in train_items.items():
        items = recs_by_user.get(user, set())
        assert items <= all_items - seen
        assert len(items) == min(10, len(all_items - seen))


def test_recommendations_outperform_popularity_baseline(spark, shop_dir):
    train_items, holdout_items = shopping_history(shop_dir)
    users_per_item = Counter(item for items in train_items.values() for item in items)
    popular = sorted(users_per_item, key=lambda item: (-users_per_item[item], item))
    recs_by_user = get_recommended_items(spark, shop_dir)

    model_hits = sum(
        bool(holdout_items[user] & recs_by_user[user]) for user in train_items
    )
    baseline_hits = sum(
        bool(
            holdout_items[user].intersection(
                [item for item in popular if item not in seen][:10]
            )
        )
        for user, seen in train_items.items()
    )
    assert model_hits > 1.2 * baseline_hits


def test_forecast_covers_every_hour_of_every_known_category(spark, data_dir):
    views = sql(
        data_dir,
        f"""SELECT category_id, {floor_div("event_time", 3600)} FROM behavior_events
            WHERE behavior = 'pv' AND category_id IS NOT NULL AND event_time IS NOT NULL""",
    )
    counts = Counter(views)
    holdout_start = max(hour for _, hour in views) // 24 * 24
    expected = [
        (
            category,
            (hour + 1) * 3_600_000,
            counts[category, hour],
            counts[category, hour - 24],
        )
        for category in {category for category, hour in views if hour < holdout_start}
        for hour in range(holdout_start, holdout_start + 24)
    ]
    result = rows(forecast.category_view_forecast(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] < float("inf") for row in result)


@pytest.mark.parametrize("folder", ["shop_dir", "large_shop_dir"])
def test_forecast_outperforms_previous_day_baseline(spark, request, folder):
    hourly = forecast.category_view_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    model_mae, baseline_mae = (
        (hourly[column] - hourly.actual).abs().mean()
        for column in ("forecast", "previous_day")
    )
    assert model_mae <= 0.85 * baseline_mae


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, shop_dir
):
    expected_features = sql(
        shop_dir,
        f"""SELECT user_id, avg((behavior = 'fav')::INTEGER), avg((behavior = 'cart')::INTEGER),
                avg((behavior = 'buy')::INTEGER), avg((event_time % 86400 < 21600)::INTEGER)
            FROM behavior_events WHERE {SHOPPING_FILTER} GROUP BY user_id""",
    )
    users = rows(groups.shopper_segments(spark, shop_dir))
    assert_same_rows([user[:-1] for user in users], expected_features)

    points = np.array([user[1:-1] for user in users])
    segments = np.array([u[-1] for u in users])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("rare", [[], ["fav"], ["fav", "cart", "buy"]])
def test_few_distinct_shopper_profiles_get_separate_segments(spark, rare):
    behaviors = ["pv"] * 5_000 + rare
    events = add_seq(
        (user, 1, 1, behavior, 40_000) for user, behavior in enumerate(behaviors)
    )
    segmented = groups.segment_shoppers(create_df(spark, events, BEHAVIOR_EVENT_SCHEMA))
    sizes = segmented.groupBy("segment").count()
    assert sorted(count for _, count in rows(sizes)) == [1] * len(rare) + [5_000]


def test_empty_segment_raises_after_max_fits(spark, monkeypatch):
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    monkeypatch.setattr(groups, "MAX_FITS", 2)
    events = create_df(
        spark, add_seq([(1, 1, 1, "pv", 0), (2, 1, 1, "buy", 0)]), BEHAVIOR_EVENT_SCHEMA
    )
    with pytest.raises(RuntimeError, match="stayed empty in 2 fits"):
        groups.segment_shoppers(events)


def test_each_viewed_item_has_one_community_labeled_by_min_item_id(spark, awkward_dir):
    result = rows(groups.item_communities(spark, awkward_dir))
    members = defaultdict(list)
    for item, community, _ in result:
        members[community].append(item)
    viewed = sql(
        awkward_dir, f"SELECT DISTINCT item_id FROM behavior_events WHERE {IS_VIEW}"
    )
    assert_same_rows([row[:1] for row in result], viewed)
    assert_same_rows(
        result,
        [
            (item, min(items), len(items))
            for items in members.values()
            for item in items
        ],
    )


def test_communities_recover_categories_without_labels(spark, shop_dir):
    category_by_item = dict(
        sql(
            shop_dir,
            "SELECT item_id, mode(category_id) FROM behavior_events GROUP BY 1",
        )
    )
    result = rows(groups.item_communities(spark, shop_dir))
    overlaps = Counter(
        (community, category_by_item[item]) for item, community, _ in result
    )
    for axis in (0, 1):
        max_overlaps = {
            pair[axis]: count for pair, count in reversed(overlaps.most_common())
        }
        assert sum(max_overlaps.values()) >= 0.85 * len(result)


@pytest.fixture(scope="module")
def browsing_dir(tmp_path_factory):
    """Write synthetic traffic from regular users, a shared gateway, a crawler and a scraper."""
    visit = [
        ("GET", "/"),
        ("GET", "/static/a.css"),
        ("GET", "/item/1"),
        ("POST", "/cart"),
        ("GET", "/"),
    ]

    def make_requests(ip, visits):
        return [
            (ip, "-", step * 9_000, *request)
            for step, request in enumerate(visit * visits)
        ]

    requests = [
        row
        for host in range(30)
        for row in make_requests(f"192.0.2.{host}", 1 + host % 3)
    ]
    requests += make_requests("gateway", 200)
    requests += [("passer-by", "-", 0, "GET", "/"), (None, "-", 0, "GET", "/")]
    requests += [
        ("crawler", "-", page * 40_000, "GET", f"/item/{page}") for page in range(900)
    ]
    requests += [
        ("scraper", "-", page * 500, None, f"/item/{page}") for page in range(40)
    ]
    return write_tables(
        tmp_path_factory.mktemp("browsing"), access_events=add_seq(requests)
    )


def test_flags_crawlers_but_not_high_traffic_gateway(spark, browsing_dir):
    scores = crawlers.crawler_anomaly_scores(spark, browsing_dir)
    assert_same_rows(
        scores.where("is_crawler").select("ip"), [("crawler",), ("scraper",)]
    )
    assert scores.where("anomaly_score BETWEEN 0 AND 1").count() == 34


def test_leaderboard_excludes_only_crawler_traffic(spark, browsing_dir):
    non_crawler_sql = (
        "(FROM access_events WHERE ip IS NULL OR ip NOT IN ('crawler', 'scraper'))"
    )
    expected = sql(browsing_dir, top_five(hit_counts(non_crawler_sql)))
    assert_same_rows(crawlers.hot_urls_without_crawlers(spark, browsing_dir), expected)
