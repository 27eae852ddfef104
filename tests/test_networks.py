"""Company identities and centrality against plain searches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
from conftest import assert_same_rows

from marketlake.operators.graphs import centrality
from marketlake.operators.identities import company_identities

FIELDS = "load_date date, batch int, seq long, name string, ticker string, cik string, cusip string"


def test_identities_equal_a_search_over_all_pairs(spark):
    rng, rows = random.Random(5), []
    for i in range(250):
        word = rng.choice(["Ab", "Abc", "A b C d", "abcd ef", "Xy", " ", None, "XYZ", "Q", "É co"])
        values = [rng.choice([f"T{rng.randint(0, 60)}", None]), rng.choice([f"{rng.randint(0, 150):010}", "\t", None]), rng.choice([f"C{rng.randint(0, 150)}", "", None])]
        rows.append((dt.date(2025, 1, 1) + dt.timedelta(days=i % 9), i % 2, i, word, *values))
    rows += rows[:5]  # the same records again
    clean = lambda v: None if v is None or not v.strip() else v
    known = {r[:3]: (r[0], *map(clean, r[3:])) for r in rows if any(map(clean, r[4:]))}
    root = {k: k for k in known}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    plain = lambda name: "".join(name.lower().split())
    for a, b in combinations(known, 2):
        (_, name, ticker, *numbers), (_, other, ticker2, *numbers2) = known[a], known[b]
        same = any(x is not None and x == y for x, y in zip(numbers, numbers2, strict=True))
        if not same and name and other and ticker and ticker == ticker2:
            same = plain(name).startswith(plain(other)) or plain(other).startswith(plain(name))
        if same:
            root[find(a)] = find(b)
    groups = {}
    for k in known:
        groups.setdefault(find(k), []).append(known[k])
    expected = [
        (*(sorted({r[i] for r in own} - {None}) for i in range(1, 5)), len(own), min(r[0] for r in own), max(r[0] for r in own)) for own in groups.values()
    ]
    assert_same_rows(company_identities(spark.createDataFrame(rows, FIELDS).repartition(3)).collect(), expected)
    assert max(len(own) for own in groups.values()) > 5 and len(groups) > 20


def test_centrality_equals_the_solution_of_the_equations(spark):
    rng = random.Random(6)
    groups = [{f"n{min(int(rng.expovariate(0.1)), 60)}" for _ in range(rng.choice([1, 2, 2, 3, 25]))} for _ in range(200)] + [{"far", "away"}]
    names = sorted(set().union(*(g for g in groups if len(g) > 1)))
    at, links = {x: i for i, x in enumerate(names)}, np.zeros((len(names), len(names)))
    for g in groups:
        for a, b in combinations(g, 2):
            links[at[a], at[b]] += 1
            links[at[b], at[a]] += 1
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * links / links.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    rows = [(i, x) for i, g in enumerate(groups) for x in g]
    found = {r.node: r for r in centrality(spark.createDataFrame(rows, "group long, node string")).collect()}
    assert sorted(found) == names
    assert all(abs(found[x].centrality / solved[at[x]] - 1) < 0.001 for x in names)
    assert all(found[x].groups == sum(x in g for g in groups if len(g) > 1) for x in names)
    assert centrality(spark.createDataFrame([(1, "a"), (2, "b")], "group long, node string")).count() == 0
