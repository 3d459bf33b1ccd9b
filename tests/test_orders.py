import random
from collections import defaultdict

import pytest

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN
from shopsignal.functions.epoch_sql import utc_day
from shopsignal.plans import orders
from shopsignal.plans.orders_sql import ORDER_OUTCOMES
from shopsignal.sources.catalog import ORDER_EVENT_SCHEMA
from tests import by_hand
from tests.support import assert_same_rows, create_df, add_seq, rows, sql

# Maps an order's events (c = create, p = pay, o = other, followed by the event time) to the
# expected (create_time, status) rows under the pattern rule and under the deadline rule.
CASES = {
    "c0 o2 p7": ([(0, "paid")], [(0, "paid")]),
    "c0 p599": ([(0, "paid")], [(0, "paid")]),
    "c0 p600": ([(0, "timeout")], [(0, "paid")]),
    "c0 p601": ([(0, "timeout")], [(0, "timeout")]),
    "c0": ([(0, "timeout")], [(0, "timeout")]),
    "p0": ([], []),
    "c0 p0": ([(0, "paid")], [(0, "paid")]),
    "p0 c0": ([(0, "timeout")], []),
    "p0 c5": ([(5, "timeout")], []),
    "c0 c10 p20": ([(0, "paid"), (10, "paid")], [(0, "paid"), (10, "timeout")]),
    "c0 p5 p6": ([(0, "paid")], [(0, "paid")]),
    "c0 c0": ([(0, "timeout"), (0, "timeout")], [(0, "timeout")]),
    "c0 p5 c10": ([(0, "paid"), (10, "timeout")], [(0, "paid")]),
    "c0 p5 c601": ([(0, "paid"), (601, "timeout")], [(0, "paid"), (601, "timeout")]),
}
EVENT_TYPES = {"c": "create", "p": "pay", "o": "other"}
STATUS_COLUMNS = ["order_id", "create_time", "status"]


@pytest.mark.parametrize(
    "column, rule", [(0, orders.match_payments), (1, orders.decide_deadlines)]
)
def test_rules_handle_boundary_cases(spark, column, rule):
    events = add_seq(
        (order, EVENT_TYPES[event[0]], int(event[1:]))
        for order, case in enumerate(CASES)
        for event in case.split()
    )
    expected = [
        (order, *row)
        for order, case in enumerate(CASES.values())
        for row in case[column]
    ]
    assert_same_rows(
        rule(create_df(spark, events, ORDER_EVENT_SCHEMA)).select(*STATUS_COLUMNS),
        expected,
    )


def test_late_payment_counts_in_arrival_order_if_watermark_has_not_advanced(spark):
    events = [
        (1, "create", 842),
        (2, "create", 843),
        (2, "pay", 850),
        (1, "pay", 1_920),
    ]
    result = orders.decide_deadlines_as_arrived(
        create_df(spark, add_seq(events), ORDER_EVENT_SCHEMA)
    )
    assert_same_rows(
        result.select(*STATUS_COLUMNS), [(1, 842, "paid"), (2, 843, "paid")]
    )


def generate_order_history(seed):
    """Generate skewed order events with repeated creates, idle gaps and hours-late creates."""
    rng = random.Random(seed)
    events, now, resumed_at = [], -500, -500
    for _ in range(12_000):
        now += rng.random() < 0.15
        if rng.random() < 0.0005:
            now = resumed_at = now + 300
        # A payment with no pending deadline would suppress all later verdicts for the order.
        is_payment = now > resumed_at + 16 and rng.random() < 0.04 + 0.02 * seed
        delay = rng.choice([0] * 6 + [1, 2, 3, 13, 14, 0 if is_payment else 9_000])
        order = rng.choice([0] * 30 + [1] * 15 + list(range(2, 40)))
        events.append((order, "pay" if is_payment else "create", now - delay))
    return add_seq(events)


parametrize_deadline_rules = pytest.mark.parametrize(
    "rule, by_hand_rule, options",
    [
        (orders.decide_deadlines, by_hand.deadline_verdicts, {}),
        (
            orders.decide_deadlines_as_arrived,
            by_hand.deadline_verdicts_as_arrived,
            {"lateness": 3},
        ),
    ],
)


@pytest.mark.parametrize("seed", range(3))
@parametrize_deadline_rules
def test_splitting_hot_keys_into_blocks_preserves_verdicts(
    spark, tiny_blocks, seed, rule, by_hand_rule, options
):
    events = generate_order_history(seed)
    expected = by_hand_rule(events, timeout=10, **options)
    assert sum(order == 0 and status == "paid" for order, _, status in expected) > 80

    result = rule(create_df(spark, events, ORDER_EVENT_SCHEMA), timeout=10, **options)

    assert_same_rows(result.select(*STATUS_COLUMNS), expected)


@parametrize_deadline_rules
def test_verdicts_at_int64_boundaries(spark, tiny_blocks, rule, by_hand_rule, options):
    history = [
        event[1:]
        for event in generate_order_history(seed=0)[:3_000]
        if event[3] >= -500
    ]
    max_time = max(time for _, _, time in history)
    events = add_seq(
        (order, kind, time + offset)
        for offset in (LONG_MIN + 500, LONG_MAX - max_time)
        for order, kind, time in [
            *history,
            (99, "create", max_time - 1),
            (99, "create", max_time),
        ]
    )
    result = rule(create_df(spark, events, ORDER_EVENT_SCHEMA), timeout=10, **options)
    assert_same_rows(
        result.select(*STATUS_COLUMNS), by_hand_rule(events, timeout=10, **options)
    )


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    latencies = defaultdict(list)
    for day, latency in sql(
        data_dir,
        f"""SELECT {utc_day("create_time")}, next_pay_time - create_time
            FROM ({ORDER_OUTCOMES}) WHERE next_pay_time IS NOT NULL""",
    ):
        latencies[day].append(latency)

    result = rows(orders.approx_payment_latency(spark, data_dir))

    assert_same_rows(
        [row[:2] for row in result], [(day, len(v)) for day, v in latencies.items()]
    )
    for day, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in latencies[day]
            assert (
                sum(latency < estimate for latency in latencies[day])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies[day])
                >= (quantile - 0.001) * count - 1
            )
