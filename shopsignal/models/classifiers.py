"""Binary classifiers for cart conversion, order timeouts and attacked accounts.

The first two predict future outcomes. To avoid leakage, their features use only data available at
prediction time, and the last UTC day is held out for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    elapsed,
    floor_div,
)
from shopsignal.models.scoring import (
    is_night,
    get_holdout_day,
    time_of_day_features,
    fit_and_score,
)
from shopsignal.operators.joins import skew_join
from shopsignal.operators.sequences import EVENT_ORDER, with_previous
from shopsignal.operators.timeline import Timeline, total
from shopsignal.plans.logins import PAIR_WITHIN, USER, get_login_attempts
from shopsignal.plans.orders import (
    PAYMENT_TIMEOUT,
    filter_valid_order_events,
    is_create,
    reconciliation_aggregates,
)
from shopsignal.plans.shoppers import (
    BEHAVIORS,
    USER_AND_ITEM,
    has_behavior,
    match_carts,
)
from shopsignal.sources.catalog import read_table

# One account in this many is held out for testing.
ACCOUNTS_PER_HOLDOUT = 5


def score_carts(events: DataFrame) -> DataFrame:
    """Predict the probability that each cart addition leads to a purchase within an hour.

    Features are the prior activity of the user and the item, plus a night-time indicator.
    """
    valid_events = events.dropna(subset=[*USER_AND_ITEM, "event_time"])
    carts = (
        match_carts(valid_events)
        .join(_count_events_before_cart(valid_events, "user_id", BEHAVIORS), "seq")
        .join(
            _count_events_before_cart(valid_events, "item_id", ["cart", "buy"]), "seq"
        )
        .withColumn(
            "held_out",
            floor_div("event_time", SECONDS_PER_DAY) == get_holdout_day(valid_events),
        )
        .withColumn("label", F.col("bought").cast("int"))
    )
    user_counts = {name: F.col(f"user_id_{name}") for name in BEHAVIORS}
    user_total = sum(user_counts.values())
    features = [
        *(F.log1p(count) for count in user_counts.values()),
        *(user_counts[name] / (user_total + 5) for name in ("fav", "cart", "buy")),
        F.log((user_counts["buy"] + 1) / (user_counts["cart"] + 2)),
        F.log((F.col("item_id_buy") + 2) / (F.col("item_id_cart") + 4)),
        is_night("event_time"),
    ]
    return fit_and_score(carts, features, ["seq", *USER_AND_ITEM])


def score_open_orders(
    events: DataFrame,
    prediction_delay: int = SECONDS_PER_MINUTE,
    timeout: int = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Predict the timeout probability of orders unpaid ``prediction_delay`` after first creation.

    Features are the order's other events up to that point and the time of day.
    """
    valid_events = filter_valid_order_events(events)
    time_to_pay = elapsed("create_time", "pay_time")
    open_orders = (
        valid_events.groupBy("order_id")
        .agg(*reconciliation_aggregates())
        .filter(
            F.col("create_time").isNotNull()
            & (time_to_pay.isNull() | (time_to_pay >= prediction_delay))
        )
        .select(
            "order_id",
            "create_time",
            F.when(time_to_pay < timeout, 0).otherwise(1).alias("label"),
        )
    )
    orders = (
        skew_join(valid_events, open_orders, ["order_id"])
        .filter(elapsed("create_time", "event_time") < prediction_delay)
        .groupBy(*open_orders.columns)
        .agg(
            F.count_if(is_create()).alias("creates"),
            F.count_if(F.col("event_type") == "cancel").alias("cancels"),
            F.count("*").alias("events"),
        )
        .withColumn(
            "held_out",
            floor_div("create_time", SECONDS_PER_DAY) == get_holdout_day(valid_events),
        )
    )
    features = [
        F.col("creates") > 1,
        F.col("cancels") > 0,
        F.col("events") > F.col("creates") + F.col("cancels"),
        *time_of_day_features("create_time"),
    ]
    return fit_and_score(orders, features, ["order_id", "create_time"])


def score_accounts(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict the probability that each account's password was attacked rather than mistyped.

    Features describe the count, velocity and source IP type of the account's failed logins.
    """
    valid_logins = logins.dropna(subset="user_id")
    is_consecutive_failure = F.col("failed") & F.col("previous.failed")
    failure_gap = F.when(
        is_consecutive_failure, elapsed("previous.event_time", "event_time")
    )
    velocity_features = (
        with_previous(
            get_login_attempts(logins), USER, EVENT_ORDER, ["failed", "event_time"]
        )
        .groupBy("user_id")
        .agg(
            F.count_if(failure_gap <= 2).alias("instant"),
            F.count_if(failure_gap < PAIR_WITHIN).alias("quick"),
        )
    )
    labels = reviews.filter(F.col("attacked").isin(0, 1)).withColumnRenamed(
        "attacked", "label"
    )
    ip_features = _failure_ip_features(valid_logins)
    accounts = (
        ip_features.join(velocity_features, "user_id", "left")
        .join(labels, "user_id", "left")
        .withColumn("held_out", F.col("user_id") % ACCOUNTS_PER_HOLDOUT == 0)
    )
    counts = [
        F.col(name)
        for name in [*ip_features.columns, *velocity_features.columns]
        if name != "user_id"
    ]
    features = [*(F.log1p(count) for count in counts), *(count > 0 for count in counts)]
    return fit_and_score(accounts, features, ["user_id"])


def _count_events_before_cart(
    events: DataFrame, key: str, behaviors: Sequence[str]
) -> DataFrame:
    """For each cart addition's ``seq``, count its key's events in earlier seconds by behaviour."""
    # Each cart addition is emitted twice: to read the totals before its second, and to be counted.
    expanded_events = (
        events.filter(has_behavior(*behaviors))
        .withColumn("counts", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(F.col("counts") | has_behavior("cart"))
    )
    running_totals = {
        f"{key}_{name}": total((F.col("counts") & has_behavior(name)).cast("int"))
        for name in behaviors
    }
    timeline = Timeline.of(expanded_events, [key], ["event_time", "counts", "seq"])
    return (
        timeline.before(**running_totals)
        .rows.filter(~F.col("counts"))
        .select("seq", *running_totals)
    )


def _failure_ip_features(logins: DataFrame) -> DataFrame:
    """Count each user's login attempts by outcome and their failures by source IP type."""
    outcomes = {"failures": "fail", "successes": "success", "lockouts": "locked"}
    user_ip_counts = logins.groupBy("user_id", "ip").agg(
        *(
            F.count_if(F.col("event_type") == event_type).alias(name)
            for name, event_type in outcomes.items()
        )
    )
    failures = F.col("failures")
    ip_flags = (
        user_ip_counts.dropna(subset="ip")
        .groupBy("ip")
        .agg(
            (F.sum(failures) > 3 * F.sum("successes")).alias("mostly_fails"),
            (F.count_if(failures > 0) >= 5).alias("tries_many"),
        )
    )
    ip_conditions = {
        "from_unproven": F.col("ip").isNotNull() & (F.col("successes") == 0),
        "from_failing": F.col("mostly_fails"),
        "from_spraying": F.col("mostly_fails") & F.col("tries_many"),
    }
    return (
        skew_join(user_ip_counts, ip_flags, ["ip"], "left")
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in outcomes),
            *(
                F.sum(F.when(condition, failures)).alias(name)
                for name, condition in ip_conditions.items()
            ),
            F.count_if(failures > 0).alias("failing_addresses"),
            F.max(failures).alias("most_from_one_address"),
        )
    )


def cart_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, at add-to-cart time, the probability that the item is bought within an hour."""
    return score_carts(read_table(spark, data_dir, "behavior_events"))


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an order still unpaid one minute after creation times out."""
    return score_open_orders(read_table(spark, data_dir, "order_events"))


def attacked_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account was attacked, using manual reviews as labels."""
    logins = read_table(spark, data_dir, "login_events")
    return score_accounts(logins, read_table(spark, data_dir, "account_reviews"))
