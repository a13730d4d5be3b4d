"""Best partners of every item against plain pair counts."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from conftest import assert_matches_sql
from shoplake.operators import cooccurrence
from shoplake.session import configure
from shoplake.sources.tables import read_table

EVENTS = "user_id string, event_type string, item_id string, event_timestamp timestamp, processing_timestamp timestamp"


@pytest.mark.parametrize("popular", [1, 12, 200])
def test_partners_equal_plain_pair_counts(spark, popular):
    """Made-up events; one user views most items every day."""
    configure(spark)
    random.seed(popular)
    items = [f"i{i}" for i in range(60)]
    weights = [60 / (i + 1) for i in range(60)]
    baskets = {("hot", d): set(random.sample(items, 45)) for d in range(1, 9)}
    baskets |= {(f"u{u}", d): set(random.choices(items, weights, k=random.randint(1, 6))) for u in range(40) for d in (1, 2)}
    rows = [(u, "view_item", i, datetime(2026, 3, d, 5), None) for (u, d), some in baskets.items() for i in some] * 2
    rows += [("hot", "view_item", None, datetime(2026, 3, 1), None), ("hot", "purchase", "sold", datetime(2026, 3, 1), None),
             ("", "view_item", "i1", datetime(2026, 3, 1), None), ("", "view_item", "i59", datetime(2026, 3, 1), None)]
    seen, pairs = Counter(), Counter()
    for some in [*baskets.values(), {"i1", "i59"}]:
        seen.update(some)
        pairs.update((a, b) for a in some for b in some if a != b)
    expected = []
    for item in seen:
        partners = sorted((-n, -seen[b], b) for (a, b), n in pairs.items() if a == item)
        expected += [(item, rank, b, -n) for rank, (n, _, b) in enumerate(partners[:10], 1)]
    found = cooccurrence.items_viewed_together(spark.createDataFrame(rows, EVENTS), popular=popular)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_partners_on_exported_tables(spark, table, request):
    configure(spark)
    folder = request.getfixturevalue(table)
    assert_matches_sql(cooccurrence.items_viewed_together(read_table(spark, folder, "silver_events")), folder,
                       cooccurrence.ITEMS_VIEWED_TOGETHER_SQL)


def test_no_events(spark):
    configure(spark)
    assert cooccurrence.items_viewed_together(spark.createDataFrame([], EVENTS)).collect() == []
