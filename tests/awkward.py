"""Generate small edge-case tables. All data, including the corrupt lines, is synthetic.

One hot key holds a third of each table. Timestamps span the Unix epoch and midnight, often tie and
hit every threshold. Any column can be null, and rows arrive late, duplicated and shuffled in files.
"""

import random
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

BASE_TIMES = [-90_000, -3_601, -3, 40_000, 86_398, 90_000, 130_000, 172_500]
OFFSETS = [
    0,
    0,
    1,
    2,
    3,
    4,
    5,
    10,
    12,
    59,
    60,
    599,
    600,
    601,
    1_200,
    2_400,
    3_000,
    3_600,
    4_801,
]
DELAYS = [0] * 12 + [1, 2, 3, 4, 8, 9, 700, 5_000]

BEHAVIORS = ["pv"] * 8 + ["cart", "buy"] * 3 + ["fav", "PV", " pv", "", "浏览"]
LOGIN_TYPES = ["fail"] * 10 + ["success"] * 4 + ["FAIL", "locked", ""]
ORDER_TYPES = ["create"] * 6 + ["pay"] * 3 + ["other", '"create"', "Pay", ""]
URLS = [
    "/checkout",
    "/a",
    "/A",
    "/a/",
    "/a?x=1",
    "/static/a.css",
    "/é",
    "/😀",
    "/～",
    "?q",
    "",
]
ADDRESSES = ["", "2001:db8::1", *(f"192.0.2.{host}" for host in range(2, 12))]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def make_behavior(time):
        item = sample_skewed(2**53 + 1, range(-2, 25))
        return (
            sample_skewed(7, range(-3, 25)),
            item,
            sample_skewed(0, [item % 3]),
            rng.choice(BEHAVIORS),
            time,
        )

    def make_request(time):
        millis = time * 1000 + rng.choice([0, 0, 0, 1, 999])
        return (
            sample_skewed("192.0.2.1", ADDRESSES),
            "-",
            millis,
            "GET",
            sample_skewed("/", URLS),
        )

    def make_login(time):
        user = sample_skewed(2**60 + 1, range(-2, 12))
        ip = sample_skewed("192.0.2.1", [*ADDRESSES, f"10.0.{user}.{time % 9}"])
        return user, ip, rng.choice(LOGIN_TYPES), time

    def make_order(time):
        min_id = time // 40_000 * 60
        return (
            sample_skewed(0, range(min_id, min_id + 70)),
            rng.choice(ORDER_TYPES),
            time,
        )

    def generate_events(make_record, count):
        with_nulls = (
            tuple(None if rng.random() < 0.02 else value for value in record)
            for record in _simulate_arrivals(rng, make_record, count)
        )
        return _to_table_rows(rng, with_nulls)

    def generate_lines(make_record, count, to_fields=tuple, separator=","):
        records = _simulate_arrivals(rng, make_record, count)
        return [
            _format_line(rng, list(map(str, to_fields(record))), separator)
            for record in records
        ]

    tables = {
        "behavior_events": generate_events(make_behavior, 1_200),
        "access_events": generate_events(make_request, 1_200),
        "login_events": generate_events(make_login, 1_000),
        "order_events": generate_events(make_order, 900),
        "account_reviews": [
            (user, rng.choice([0, 1, 1, None, 2])) for user in range(-1, 14)
        ],
        "behavior_topic": _to_messages(rng, generate_lines(make_behavior, 400)),
    }
    replayed_lines = [
        ",".join(map(str, row[1:])) for row in tables["behavior_events"][:30]
    ]
    raw_lines = {
        "behavior_lines": generate_lines(make_behavior, 300)
        + replayed_lines
        + ["1,2,3,pv,400000"],
        "access_lines": generate_lines(make_request, 300, _log_fields, " "),
        "login_lines": generate_lines(make_login, 600),
        "order_lines": generate_lines(make_order, 600),
    }
    return tables | {
        name: _to_table_rows(rng, zip(lines)) for name, lines in raw_lines.items()
    }


def _simulate_arrivals(rng, make_record, count):
    times = [rng.choice(BASE_TIMES) + rng.choice(OFFSETS) for _ in range(count)]
    events = [(time, make_record(time)) for time in times]
    events += rng.sample(events, count // 20)
    return [
        record
        for _, record in sorted(events, key=lambda event: event[0] + rng.choice(DELAYS))
    ]


def _to_table_rows(rng, records):
    seq, table = -500, []
    for record in records:
        seq += rng.choice([1, 1, 7, 10**9 if seq > 0 else 2])
        table.append((seq, *record))
    return rng.sample(table, len(table))


def _log_fields(record):
    ip, user, millis, method, url = record
    time = EPOCH + timedelta(milliseconds=millis)
    return ip, user, "-", f"{time:%d/%m/%Y:%H:%M:%S}", "+0800", method, url


def _format_line(rng, fields, separator):
    line = separator.join(fields)
    corrupted_lines = [
        separator.join(f"\t{field}\x00" for field in fields),
        f"{line}{separator}extra",
        f"{line}\r",
        f"\ufeff{line}",
        f"{line}\xa0",
        separator.join(fields[:-1]) + separator,
        separator.join(f'"{field}"' if field.isalpha() else field for field in fields),
        line.replace("/01/", "/Jan/"),
        "",
        None,
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line


def _to_messages(rng, lines):
    offsets, messages = {}, []
    for index, line in enumerate(lines):
        partition = rng.choice(["hotitems"] * 9 + ["trial"]), rng.choice([0, 0, 1, 5])
        offsets[partition] = offsets.get(partition, 16_300) + rng.choice(
            [1] * 9 + [2, 40]
        )
        value = None if line is None else line.encode()
        if value and rng.random() < 0.05:
            value = value.replace(b"pv", b"p\xffv")
        messages.append(
            (*partition, offsets[partition], value, EPOCH + timedelta(seconds=index))
        )
    messages += rng.choices(messages, k=60)
    return rng.sample(messages, len(messages))
