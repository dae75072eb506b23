"""The dense part of the review graph and coordinated reviewers, on made-up reviews."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from starboard.plans import communities
from starboard.plans.communities import coordinated_reviewers, reviews_k_core

DAY = 86_400
SCHEMA = ("reviewerID string, reviewerName string, asin string, overall double, reviewTime string, "
          "unixReviewTime long, vote string")


def table(spark, rows):
    return spark.createDataFrame([(r, "name", a, s, "", t, None) for r, a, s, t in rows], SCHEMA).repartition(3)


def peeled(rows, k):
    rows = [r for r in rows if r[0] and r[1]]
    while True:
        reviewers, books = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        left = [r for r in rows if reviewers[r[0]] >= k and books[r[1]] >= k]
        if len(left) == len(rows):
            return left
        rows = left


def test_k_core_equals_peeling(spark):
    rng = random.Random(4)
    rows = [(f"r{int(rng.paretovariate(0.7)) % 60}", f"b{int(rng.paretovariate(0.6)) % 50}", 5.0, i) for i in range(400)]
    # a chain from which one link falls away at a time
    rows += [(f"c{i}", f"d{i + j}", 5.0, i) for i in range(12) for j in (0, 1)]
    rows += [(None, "b1", 5.0, 0), ("r1", None, 5.0, 0)] + rows[:20]
    reviews = table(spark, rows)
    for k in (1, 2, 3, 5, 1000):
        core = reviews_k_core(reviews, k)
        found = sorted((r["reviewerID"], r["asin"], r["overall"], r["unixReviewTime"]) for r in core.collect())
        assert found == sorted(peeled(rows, k))
    assert reviews_k_core(reviews_k_core(reviews, 3), 3).count() == reviews_k_core(reviews, 3).count()


def brute_force(rows, days, min_books):
    rows = {r for r in rows if None not in r}
    agreed = {}
    for a, b in combinations(rows, 2):
        if a[0] != b[0] and a[1:3] == b[1:3] and abs(a[3] - b[3]) <= days * DAY:
            agreed.setdefault(frozenset((a[0], b[0])), set()).add(a[1])
    links = [tuple(pair) for pair, books in agreed.items() if len(books) >= min_books]
    group = {r: r for pair in links for r in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    sizes, degree = Counter(group.values()), Counter(r for pair in links for r in pair)
    return sorted((r, g, sizes[g], degree[r]) for r, g in group.items())


def test_coordinated_reviewers_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    rows = [(f"r{rng.randrange(40)}", f"b{int(rng.paretovariate(0.8)) % 30}", float(rng.choice([1, 5])), rng.randrange(300) * DAY)
            for _ in range(700)]
    rows += [(f"ring{i}", f"x{j}", 5.0, (100 * j + 20 * i) * DAY) for i in range(4) for j in range(4)]
    rows += rows[:50] + [(None, "b1", 5.0, 0), ("r1", "b1", None, 0), ("r1", "b1", 5.0, None)]
    for days, min_books in ((30, 3), (5, 2), (40, 1), (1, 30)):
        found = coordinated_reviewers(table(spark, rows), days, min_books)
        expected = brute_force(rows, days, min_books)
        assert sorted(map(tuple, found.collect())) == expected
        assert expected or min_books == 30


def test_only_the_missing_book_of_close_reviewers_is_looked_up(spark, monkeypatch):
    # two busy reviewers agree on three of their many books, one of them a bestseller that everybody reviews
    rows = [(f"r{i}", "bestseller", 5.0, 0) for i in range(200)]
    rows += [(r, f"{r}-{i}", 5.0, 0) for r in ("r0", "r1") for i in range(300)]
    rows += [(r, book, 5.0, 0) for r in ("r0", "r1") for book in ("x", "y")]
    tables = {}
    write = communities.written
    monkeypatch.setattr(communities, "written", lambda df, name: tables.setdefault(name, write(df, name)))
    found = coordinated_reviewers(table(spark, rows))
    assert sorted(map(tuple, found.collect())) == [("r0", "r0", 2, 1), ("r1", "r0", 2, 1)]
    assert tables["close-readers"].count() == 1
    assert tables["numbered-ratings"].where("book != top").count() == 4


def test_no_reviews(spark):
    empty = table(spark, [("r", "b", 5.0, 0)]).where("false")
    assert reviews_k_core(empty).count() == coordinated_reviewers(empty).count() == 0
