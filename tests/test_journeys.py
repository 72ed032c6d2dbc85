"""Pages seen together and paths followed, worked out by hand and by brute force."""

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

from accesslens.operators.journeys import page_association_rules, page_path_funnel
from accesslens.operators.visits import mark_visits

SCHEMA = "request_id bigint, host string, ts timestamp_ntz, url string"
START = dt.datetime(2024, 6, 1)


# Visits made up for the tests: (seconds after the start, url) per host.
def marked(spark, visits):
    rows = [(host, START + dt.timedelta(seconds=at), url) for host, views in visits.items() for at, url in views]
    return mark_visits(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA))


def test_rules_by_hand(spark):
    views = ["ab", "ab", "abc", "a", "c", "b", "c?", "", "aabb", "d"]
    visits = {f"h{i}": [(at, None if page == "?" else f"/{page}") for at, page in enumerate(pages or "?")] for i, pages in enumerate(views)}
    rules = page_association_rules(marked(spark, visits), Fraction(4, 10), Fraction(4, 5)).collect()
    # 10 visits, /a and /b in 5 each, together in 4: both limits are met exactly.
    assert sorted(tuple(r) for r in rules) == [("/a", "/b", 4, 0.4, 0.8, 1.6), ("/b", "/a", 4, 0.4, 0.8, 1.6)]
    assert page_association_rules(marked(spark, visits), Fraction(41, 100)).count() == 0


def test_rules_equal_all_pairs(spark):
    pick = random.Random(3)
    visits = {f"h{i}": [(at, f"/{int(pick.paretovariate(0.7))}") for at in range(pick.choice([1, 4, 60]))] for i in range(150)}
    held = [{url for _, url in views} for views in visits.values()]
    single = Counter(url for pages in held for url in pages)
    pairs = Counter(pair for pages in held for pair in permutations(pages, 2))
    want = {(a, b): n for (a, b), n in pairs.items() if 20 * n >= len(held) and 3 * n >= single[a]}
    got = page_association_rules(marked(spark, visits), Fraction(1, 20), Fraction(1, 3)).collect()
    assert {(r.from_url, r.to_url): r.visits for r in got} == want and len(want) > 20


def reaches(views, path, limit):
    """The longest start of ``path`` that the views follow within the limit."""
    best = 0
    for i, (start, url) in enumerate(views):
        if url == path[0]:
            step = 1
            for at, other in views[i + 1:]:
                if step < len(path) and other == path[step] and at - start <= limit:
                    step += 1
            best = max(best, step)
    return best


def test_funnel_by_hand(spark):
    visits = {
        "whole": [(0, "/a"), (5, "/x"), (300, "/b"), (600, "/a")],        # exactly at the limit
        "late": [(0, "/a"), (300, "/b"), (601, "/a")],                    # one second too late
        "restart": [(0, "/a"), (500, "/a"), (900, "/b"), (1000, "/a")],   # only the second start is in time
        "once": [(0, "/a"), (0, "/b")],                                   # the last /a needs a request of its own
        "order": [(0, "/b"), (1, "/a")],
        "none": [(0, "/b")],
    }
    got = page_path_funnel(marked(spark, visits), ["/a", "/b", "/a"], 600).collect()
    assert [tuple(r) for r in got] == [(1, "/a", 5, 1.0), (2, "/b", 4, 0.8), (3, "/a", 2, 0.4)]
    nobody = page_path_funnel(marked(spark, visits), ["/z", "/a"]).collect()
    assert [tuple(r) for r in nobody] == [(1, "/z", 0, None), (2, "/a", 0, None)]


def test_funnel_equals_search_of_every_start(spark):
    pick = random.Random(9)
    visits = {}
    for host in range(200):
        times = sorted(pick.sample(range(1500), pick.choice([2, 10, 40])))
        visits[f"h{host}"] = [(at, pick.choice(["/a", "/b", "/c", "/d"])) for at in times]
    path = ["/a", "/b", "/b", "/c"]
    found = [reaches(views, path, 60) for views in visits.values()]
    got = page_path_funnel(marked(spark, visits), path, 60).collect()
    assert [r.visits for r in got] == [sum(n >= step for n in found) for step in range(1, 5)]
