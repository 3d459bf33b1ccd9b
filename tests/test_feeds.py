"""Tests for parsing each feed's line format. The malformed lines are synthetic test data."""

from datetime import datetime

import pytest

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN
from shopsignal.sources.catalog import LINE_SCHEMA
from shopsignal.sources.feeds import parse_feed
from tests.support import create_df, add_seq, rows

EPOCH_PLUS_5S = datetime(1970, 1, 1, 0, 0, 5)
MAY_7 = (1_430_993_103_000, datetime(2015, 5, 7, 10, 5, 3))


def make_log_line(timestamp):
    return f"192.0.2.1 - - {timestamp} +0000 GET /"


CASES = {
    "behavior": {
        "1, 10 ,1,\tpv ,5,extra": (1, 10, 1, "pv", 5, EPOCH_PLUS_5S),
        "+1,-010,0,PV,5\r\x00": (1, -10, 0, "PV", 5, EPOCH_PLUS_5S),
        "1,2,3,,5,,": (1, 2, 3, "", 5, EPOCH_PLUS_5S),
        "1,2,3,\xa0pv,5": (1, 2, 3, "\xa0pv", 5, EPOCH_PLUS_5S),
        f"{LONG_MIN},2,3,pv,{LONG_MAX}": (LONG_MIN, 2, 3, "pv", LONG_MAX, None),
        f"{'0' * 8_000}1,2,3,pv,5": (1, 2, 3, "pv", 5, EPOCH_PLUS_5S),
        "1,2,3,pv,253402300799": (
            1,
            2,
            3,
            "pv",
            253402300799,
            datetime(9999, 12, 31, 23, 59, 59),
        ),
        "1,2,3,pv,253402300800": (1, 2, 3, "pv", 253402300800, None),
        None: "empty",
        "": "empty",
        " ": "too_few_fields",
        ",,,,": "too_few_fields",
        "1,10,1,pv,": "too_few_fields",
        "1,10,1,pv, ": "bad_number",
        "1,10,1,pv,,x": "bad_number",
        "1.0,10,1,pv,5": "bad_number",
        "1,10,2147483648,pv,5": "bad_number",
        f"{LONG_MAX + 1},10,1,pv,5": "bad_number",
        '"1",10,1,pv,5': "bad_number",
        "\ufeff1,10,1,pv,5": "bad_number",
        "１,10,1,pv,5": "bad_number",
        "1,10,1,pv,5\x7f": "bad_number",
        "1,10,1,pv,5 ": "bad_number",
        "1,10,1,pv,5\x85": "bad_number",
        "+,10,1,pv,5": "bad_number",
        "+ 1,10,1,pv,5": "bad_number",
        "1.,10,1,pv,5": "bad_number",
        "1e3,10,1,pv,5": "bad_number",
        "1L,10,1,pv,5": "bad_number",
    },
    "login": {
        '1, "192.0.2.1", "fail", 5': (1, "192.0.2.1", "fail", 5, EPOCH_PLUS_5S),
        '1,""," fa"il",5': (1, "", " fail", 5, EPOCH_PLUS_5S),
        '1,"a,b",fail,5': "bad_number",
        "1,a,fail": "too_few_fields",
    },
    "order": {
        '1,"create",5': (1, '"create"', 5, EPOCH_PLUS_5S),
        "order_id,event_type,event_time": "bad_number",
        "1，create，5": "too_few_fields",
    },
    "access": {
        make_log_line("7/5/2015:10:5:3"): (
            "192.0.2.1",
            "-",
            MAY_7[0],
            "GET",
            "/",
            MAY_7[1],
        ),
        " u - 07/05/2015:10:05:03\t x get  /": ("", "u", MAY_7[0], "get", "", MAY_7[1]),
        "a - - 07/05/2015:10:05:03 +0000 GET  ": "too_few_fields",
        make_log_line("17/May/2015:10:05:03"): "bad_date",
        make_log_line("2015-05-07T10:05:03"): "bad_date",
        make_log_line(""): "bad_date",
        make_log_line("29/02/2015:10:05:03"): "bad_date",
        make_log_line("01/05/2015:24:00:00"): "bad_date",
        make_log_line("01/05/2015:23:60:00"): "bad_date",
        make_log_line("01/05/2015:23:59:60"): "bad_date",
        make_log_line("01/05/15:10:05:03"): "bad_date",
        make_log_line("01/05/0000:10:05:03"): "bad_date",
        make_log_line("01/05/2015:10:05:03]"): "bad_date",
    },
}


@pytest.mark.parametrize("feed", CASES)
def test_each_line_is_parsed_or_rejected_with_reason(spark, feed):
    lines = list(CASES[feed])
    parsed = parse_feed(create_df(spark, add_seq(lines), LINE_SCHEMA), feed)

    accepted = {lines[seq]: tuple(record) for seq, *record in rows(parsed.accepted)}
    rejected = {line: reason for _, line, reason in rows(parsed.rejected)}

    assert not accepted.keys() & rejected.keys()
    assert accepted | rejected == CASES[feed]


def test_unknown_feed_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown feed"):
        parse_feed(create_df(spark, [], LINE_SCHEMA), "clicks")
