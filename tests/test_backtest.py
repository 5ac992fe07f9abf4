"""Popular unrated items and hit rates against a plain loop over users."""

from __future__ import annotations

import random
from collections import Counter

from tessera.operators.backtest import popular_unrated_items, recommendation_hits

SCHEMA = "user_id long, item_id long, rating int, rated_at long"


def _popular(rows, k):
    order = [i for i, _ in sorted(Counter(r[1] for r in rows).items(), key=lambda x: (-x[1], x[0]))]
    rated = {}
    for user, item, *_ in rows:
        rated.setdefault(user, set()).add(item)
    return {(u, rank, i) for u, own in rated.items() for rank, i in enumerate([i for i in order if i not in own][:k], 1)}


def test_popular_items_and_hits_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(20), min(rng.randrange(40), rng.randrange(40)), rng.choice([None, 1, 5]), t) for t in range(500)]
    rows += [(99, item, 3, 0) for item in range(38)]  # a user with nearly every item
    known, later = [r for r in rows if r[3] < 300], [r for r in rows if r[3] >= 300] + [(77, 1, 5, 400)]
    popular = popular_unrated_items(spark.createDataFrame(known, SCHEMA), k=4)
    expected = _popular(known, 4)
    assert sorted(tuple(r) for r in popular.collect()) == sorted(expected)

    similar = [(u, 1, u + 1) for u in range(0, 20, 2)] + [(0, 2, 3), (99, 1, 39)]
    found = recommendation_hits({"similar": spark.createDataFrame(similar, "user_id long, rank int, item_id long"), "popular": popular},
                                spark.createDataFrame(later, SCHEMA), counted="similar")
    pairs = {(r[0], r[1]) for r in later}
    users = {u for u, *_ in similar} & {u for u, _ in pairs}
    users_at, hits_at = Counter(), Counter()
    for method, rows_ in (("similar", similar), ("popular", expected)):
        for user, rank, item in rows_:
            if user in users:
                users_at[method, rank] += 1
                hits_at[method, rank] += (user, item) in pairs
    assert {(r.method, r["rank"]): (r.num_users, r.num_hits, r.hit_rate) for r in found.collect()} == {
        key: (n, hits_at[key], hits_at[key] / n) for key, n in users_at.items()}
