"""Estimated distinct customers against exact counts, and names matched against all pairs."""

from __future__ import annotations

import random
from datetime import date, timedelta

import fixtures
from orderlake.operators.customers import active_customers, summarise_days
from orderlake.operators.names import match_restaurant_names
from orderlake.schemas import LOOKUP_SCHEMAS
from orderlake.sources.tables import Lake


def test_ranges_are_counted_from_summaries_that_take_in_new_orders(spark):
    rng, first = random.Random(2), date(2026, 3, 1)
    seen: dict[date, set] = {}
    lake = Lake.fresh(spark)
    for part in range(2):  # the second part adds to two days of the first
        rows = []
        for day in range(part * 3, part * 3 + 5):
            for _ in range(400):
                at, who = first + timedelta(days=day), f"c{rng.randrange(3_000)}"
                seen.setdefault(at, set()).add(who)
                rows += [(who, f"{at}T23:59:59")] * 2
        rows += [(None, f"{first}T00:00:00"), ("c", "never"), ("c", None)]
        orders = spark.createDataFrame(rows, "customer_id string, order_timestamp string")
        for _ in range(2):
            summaries = summarise_days(lake, orders)
    got = active_customers(summaries, (1, 7, 30)).collect()
    assert len(got) == 3 * len(seen)
    for r in got:
        exact = len(set().union(*(seen.get(r.last_day - timedelta(days=i), set()) for i in range(r.days))))
        assert abs(r.active_customers - exact) <= 0.05 * exact


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_are_matched_as_by_comparing_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abé漢 ", k=rng.randint(0, 9))) for _ in range(60)] + [None, "Long Name " * 30]
    rows = [(rng.randint(1, 40), n, 1, 1) for n in names]
    asked = ["".join(rng.choices("abé漢 ", k=rng.randint(0, 10))) for _ in range(60)] + ["lnog name " * 30, " ABÉ "]
    got = match_restaurant_names(
        spark.createDataFrame([(t,) for t in [*asked, *asked[:5]]], "typed_name string"),
        spark.createDataFrame(rows, LOOKUP_SCHEMAS["map_restaurants"]),
    ).collect()
    want = {}
    for typed in asked:
        found = [(edits(typed.lower().strip(" "), n.lower().strip(" ")), i, n) for i, n, *_ in rows if n is not None]
        best = min(found)
        want[typed] = (best[1], best[2], best[0]) if best[0] <= 2 else (None, None, None)
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert match_restaurant_names(
        spark.createDataFrame([("x",)], "typed_name string"), fixtures.lookups(spark)["map_restaurants"].limit(0)
    ).collect()[0][1:] == (None, None, None)
