"""Open orders over time against counting at every moment."""

import datetime as dt
import random

from tests.builders import raw_orders, ts
from tidemark.plans.workload import open_orders_over_time


def test_open_orders_equal_a_count_at_every_moment(spark):
    draw = random.Random(6)
    states = ["pending", " Completed\t", "CANCELLED ", "returned", "shipped", ""]
    rows = [(draw.choice([None, *range(40)]), 1, dt.date(2025, 1, 1), draw.choice(states), 1, ts(draw.choice([1, 2, 5, 6]), 6 * draw.randrange(4)), 1, i) for i in range(110)]
    orders = {}
    for order, _, _, status, _, moment, *_ in rows:
        if order is not None:
            orders.setdefault(order, []).append((moment, status.strip(" \t").upper() in ("COMPLETED", "CANCELLED", "RETURNED")))
    spans = [(min(m for m, _ in versions), min((m for m, done in versions if done), default=None)) for versions in orders.values()]
    spans = [(a, b) for a, b in spans if a != b]
    moments = {m for span in spans for m in span if m}
    day, last, want = min(moments).date(), max(moments).date(), []
    while day <= last:
        midnight = dt.datetime.combine(day, dt.time())
        count = lambda m: sum(a <= m and (b is None or m < b) for a, b in spans)
        within = [midnight, *(m for m in moments if m.date() == day)]
        want.append((day, sum(a.date() == day for a, _ in spans), sum(b is not None and b.date() == day for _, b in spans), count(max(within)), max(map(count, within))))
        day += dt.timedelta(days=1)
    got = open_orders_over_time(raw_orders(spark, rows + rows[:20])).orderBy("day")
    assert [tuple(r) for r in got.collect()] == want
    assert open_orders_over_time(raw_orders(spark, [])).count() == 0
