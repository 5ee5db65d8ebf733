"""How a database read is divided by service day."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from farelink.sources.tables import SCHEMAS, day_predicates

FIRST, LAST = dt.date(2025, 2, 28), dt.date(2025, 3, 1)


def test_conditions_name_plain_columns_and_follow_each_other():
    assert day_predicates("card_taps", FIRST, LAST) == [
        "dthr_operation >= '2025-02-28 04:00:00' AND dthr_operation < '2025-03-01 04:00:00'",
        "dthr_operation >= '2025-03-01 04:00:00' AND dthr_operation < '2025-03-02 04:00:00'",
    ]
    assert day_predicates("observed_trips", FIRST, LAST) == [
        "sdap_date >= '20250228' AND sdap_date < '20250301'", "sdap_date >= '20250301' AND sdap_date < '20250302'",
    ]
    assert day_predicates("bus_stops", FIRST, LAST) == []


@pytest.mark.parametrize("feed", [f for f in SCHEMAS if day_predicates(f, FIRST, LAST)])
def test_each_row_of_the_days_is_read_once(small, feed):
    count = lambda where: duckdb.sql(f"SELECT count(*) FROM '{os.path.join(small, feed)}.parquet' WHERE {where}").fetchall()[0][0]
    parts = day_predicates(feed, dt.date(2025, 2, 1), dt.date(2025, 4, 1))
    dated = "true" if feed == "cash_amounts" else " OR ".join(f"({p})" for p in parts)
    assert sum(map(count, parts)) == count(dated) > 0
