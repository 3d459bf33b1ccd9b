import pytest

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN
from shopsignal.plans import logins
from shopsignal.sources.catalog import LOGIN_EVENT_SCHEMA, read_table
from tests import by_hand
from tests.support import assert_same_rows, create_df, add_seq, sql

# Keys: one user's attempts in arrival order (f = fail, s = success, n = null type, then event time).
# Values: the expected alerts from the consecutive, pair and burst detectors.
CASES = {
    "f0 f1 f2": ([(0, 1), (1, 2)], [(0, 1), (1, 2)], [(0, 2, 3)]),
    "f0 f2": ([], [(0, 2)], [(0, 2, 2)]),
    "f0 f9": ([], [(0, 9)], []),
    "f0 f10": ([], [], []),
    "f0 s1 f1": ([], [], []),
    "f0 n1 f1": ([], [], []),
    "f0 f1 s2": ([(0, 1)], [(0, 1)], []),
    "f100 f50": ([(100, 50)], [], []),
    "f0 f0": ([(0, 0)], [(0, 0)], [(0, 0, 2)]),
    "f0 f2 f4 f5": ([(4, 5)], [(0, 2), (2, 4), (4, 5)], [(0, 2, 2)]),
    "f0 s3 f1 f2": ([(1, 2)], [(0, 1), (1, 2)], [(0, 2, 3)]),
    f"f{LONG_MAX} f{LONG_MIN}": ([(LONG_MAX, LONG_MIN)], [], []),
}
EVENT_TYPES = {"f": "fail", "s": "success", "n": None}
FAILURE_TIME_COLUMNS = ["user_id", "first_fail_time", "last_fail_time"]


@pytest.mark.parametrize(
    "column, detect, shown",
    [
        (0, logins.detect_consecutive, FAILURE_TIME_COLUMNS),
        (1, logins.detect_pairs, FAILURE_TIME_COLUMNS),
        (2, logins.detect_bursts, [*FAILURE_TIME_COLUMNS, "fail_count"]),
    ],
)
def test_detectors_handle_boundary_cases(spark, column, detect, shown):
    events = add_seq(
        (user_id, "192.0.2.1", EVENT_TYPES[attempt[0]], int(attempt[1:]))
        for user_id, case in enumerate(CASES)
        for attempt in case.split()
    )
    alerts_df = detect(
        logins.get_login_attempts(create_df(spark, events, LOGIN_EVENT_SCHEMA))
    )
    expected = [
        (user_id, *alert)
        for user_id, case in enumerate(CASES.values())
        for alert in case[column]
    ]
    assert_same_rows(alerts_df.select(*shown), expected)


@pytest.mark.parametrize("span, min_count", [(2, 2), (7, 3)])
def test_bursts_match_timer_based_reference_implementation(
    spark, data_dir, span, min_count
):
    events = sql(
        data_dir, "SELECT seq, user_id, event_type, event_time FROM login_events"
    )
    attempts_df = logins.get_login_attempts(read_table(spark, data_dir, "login_events"))
    bursts_df = logins.detect_bursts(attempts_df, span, min_count).select(
        *FAILURE_TIME_COLUMNS, "fail_count"
    )
    assert_same_rows(bursts_df, by_hand.bursts(events, span, min_count))
