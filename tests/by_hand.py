"""Sequential reference implementations used to verify the distributed versions.

The functions at the end return expected query results and are named after their queries.
"""

from collections import Counter, defaultdict

from shopsignal.plans.navigation_sql import PAGE_REQUESTS, PAGE_TRANSITIONS
from shopsignal.plans.orders_sql import ORDER_OUTCOMES
from shopsignal.sources.feeds_sql import PARSED_LOGINS, PARSED_ORDERS
from tests.support import sql


def _group_events_by_key(events: list[tuple]) -> dict[int, list[tuple]]:
    """Group ``(seq, key, type, time)`` events into a sorted ``(time, seq, type)`` list per key."""
    timelines = defaultdict(list)
    for seq, key, event_type, time in events:
        if key is not None and time is not None:
            timelines[key].append((time, seq, event_type))
    return {key: sorted(timeline) for key, timeline in timelines.items()}


def bursts(logins: list[tuple], span: int = 2, min_count: int = 2) -> list[tuple]:
    alerts = []
    for user, timeline in _group_events_by_key(logins).items():
        failure_times, timers = [], set()
        for time, _, event_type in [*timeline, (float("inf"), None, None)]:
            for timer in sorted(timer for timer in timers if timer < time):
                timers.remove(timer)
                if len(failure_times) >= min_count:
                    alerts.append(
                        (user, failure_times[0], failure_times[-1], len(failure_times))
                    )
                failure_times = []
            if event_type == "fail":
                failure_times.append(time)
                timers.add(time + span)
            else:
                failure_times = []
    return alerts


def deadline_verdicts(events: list[tuple], timeout: int = 600) -> list[tuple]:
    outcomes = []
    for order, timeline in _group_events_by_key(events).items():
        is_paid, deadlines = False, set()
        for time, _, event_type in [*timeline, (float("inf"), None, None)]:
            for deadline in sorted(
                deadline for deadline in deadlines if deadline < time
            ):
                deadlines.remove(deadline)
                outcomes.append(
                    (order, deadline - timeout, "paid" if is_paid else "timeout")
                )
                is_paid = False
            if event_type == "create" and not is_paid:
                deadlines.add(time + timeout)
            is_paid = is_paid or event_type == "pay"
    return outcomes


def deadline_verdicts_as_arrived(
    events: list[tuple], timeout: int = 600, lateness: int = 8
):
    paid_orders = set()
    deadlines = set()
    outcomes = []

    def fire_timers(watermark):
        for deadline, order in sorted(
            entry for entry in deadlines if entry[0] <= watermark
        ):
            deadlines.remove((deadline, order))
            outcomes.append(
                (
                    order,
                    deadline - timeout,
                    "paid" if order in paid_orders else "timeout",
                )
            )
            paid_orders.discard(order)

    max_event_time = float("-inf")
    for _, order, event_type, time in sorted(
        e for e in events if e[1] is not None and e[3] is not None
    ):
        if event_type == "pay":
            paid_orders.add(order)
        elif event_type == "create" and order not in paid_orders:
            deadlines.add((time + timeout, order))
        max_event_time = max(max_event_time, time)
        fire_timers(max_event_time - lateness)
    fire_timers(float("inf"))
    return outcomes


def hops_from(source, edges: list[tuple]) -> dict:
    adjacency = defaultdict(list)
    for src, dst, *_ in edges:
        adjacency[src].append(dst)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        small, large = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return {
        frozenset(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    }


def _load_site_graph(data_dir: str) -> tuple[dict[str, int], list[tuple]]:
    hits = dict(
        sql(data_dir, f"SELECT page, count(*) FROM {PAGE_REQUESTS} GROUP BY page")
    )
    return hits, sql(
        data_dir, f"SELECT from_page, to_page, moves FROM ({PAGE_TRANSITIONS})"
    )


def order_deadlines(data_dir: str, events: str = "order_events") -> list[tuple]:
    messages = {"paid": " order payed successfully.", "timeout": " order timeout."}
    event_rows = sql(
        data_dir, f"SELECT seq, order_id, event_type, event_time FROM {events}"
    )
    return [
        (*outcome, messages[outcome[2]]) for outcome in deadline_verdicts(event_rows)
    ]


def order_deadlines_job(data_dir: str) -> list[tuple]:
    return order_deadlines(data_dir, PARSED_ORDERS)


def order_deadlines_as_arrived(data_dir: str) -> list[tuple]:
    return deadline_verdicts_as_arrived(sql(data_dir, "FROM order_events"))


def order_detector_comparison(data_dir: str) -> list[tuple]:
    by_deadline = {
        (order, time): status for order, time, status, _ in order_deadlines(data_dir)
    }
    by_pattern = sql(
        data_dir,
        f"SELECT order_id, create_time, arg_min(status, seq) FROM ({ORDER_OUTCOMES}) GROUP BY ALL",
    )
    joined = [(*row, by_deadline.get(row[:2], "none")) for row in by_pattern]
    return [row for row in joined if row[2] != row[3]]


def login_failure_rings(data_dir: str) -> list[tuple]:
    edges = sql(
        data_dir,
        """SELECT DISTINCT user_id, ip FROM login_events
           WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''""",
    )
    members = []
    for ring in components(edges):
        users = [member for member in ring if isinstance(member, int)]
        members += [
            (user, min(users), len(users), len(ring) - len(users)) for user in users
        ]
    return members


def page_importance(data_dir: str) -> list[tuple]:
    pages, transitions = _load_site_graph(data_dir)
    out_weights = Counter()
    for src, _, count in transitions:
        out_weights[src] += count
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_mass = sum(
            score for page, score in scores.items() if page not in out_weights
        )
        contributions = dict.fromkeys(pages, dangling_mass / len(pages))
        for src, dst, count in transitions:
            contributions[dst] += scores[src] * count / out_weights[src]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    return list(scores.items())


def page_click_depth(data_dir: str) -> list[tuple]:
    pages, transitions = _load_site_graph(data_dir)
    depths = hops_from("/", transitions)
    return [(page, depths.get(page)) for page in pages]


def checkout_reach_probability(data_dir: str) -> list[tuple]:
    hits, transitions = _load_site_graph(data_dir)
    probs = initial_probs = {page: float(page == "/checkout") for page in hits}
    for _ in range(10):
        next_probs = dict(initial_probs)
        for src, dst, count in transitions:
            if src != "/checkout":
                next_probs[src] += count / hits[src] * probs[dst]
        probs = next_probs
    return [(page, hits[page], prob) for page, prob in probs.items()]


def late_event_corrections_job(data_dir: str) -> list[tuple]:
    def get_order_outcomes(events):
        messages = {"paid": " order payed successfully.", "timeout": " order timeout."}
        return {row[:2]: messages[row[2]] for row in deadline_verdicts(events)}

    def get_burst_alerts(events):
        return {row[:2]: f"在2秒之内连续登录失败{row[3]}次。" for row in bursts(events)}

    results = []
    for name, key, table, lateness, detect in (
        ("deadline", "order_id", PARSED_ORDERS, 8, get_order_outcomes),
        ("burst", "user_id", PARSED_LOGINS, 3, get_burst_alerts),
    ):
        events = sql(
            data_dir,
            f"SELECT seq, {key}, event_type, event_time FROM {table} ORDER BY 1",
        )
        max_event_time, on_time_events = float("-inf"), []
        for event in events:
            max_event_time = max(max_event_time, event[3])
            on_time_events += [event] * (max_event_time - event[3] <= lateness)
        initial = detect(on_time_events)
        final = detect(events)
        for result_key in initial | final:
            old = initial.get(result_key)
            new = final.get(result_key)
            update_type = "unchanged" if old == new else "changed"
            change_type = (
                "added" if not old else "withdrawn" if not new else update_type
            )
            results.append((name, *result_key, old, new, change_type))
    return results
