"""Card and cash taps: cleaning, rider counts from cash amounts, one cash tap per bus and second."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from farelink.config import DEFAULT
from farelink.sources import taps as tapsrc
from farelink.sources.tables import SCHEMAS


def _amounts(spark, values):
    rows = [(1, i, 1, Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["cash_amounts"])


def test_cash_riders_threshold_rule(spark):
    values = ["0.00", "1.64", "1.65", "2.00", "3.50", "5.14", "5.15", "7.00", "10.65"]
    got = {
        str(r.amt): r.riders for r in tapsrc.cash_ridership(_amounts(spark, values)).collect()
    }
    # Whole fares of 3.50, plus one when the rest reaches 1.65; lines under 1.65 are dropped.
    expect = {"1.65": 1, "2.00": 1, "3.50": 1, "5.14": 1, "5.15": 2, "7.00": 2, "10.65": 3}
    assert got == expect


def test_cash_riders_floor_rule(spark):
    cfg = DEFAULT.with_(cash_rounding="floor")
    got = {str(r.amt): r.riders for r in tapsrc.cash_ridership(_amounts(spark, ["2.00", "3.50", "6.99"]), cfg).collect()}
    assert got == {"2.00": 0, "3.50": 1, "6.99": 1}


# Card serials, buses and payments below are made up for the test.
def _card_row(card, ts, route="51", block=" 12 ", bus="331234", test="0", network=33, product="MENS"):
    return (network, card, product, ts, block, route, bus, test, ts)


def test_clean_card_taps_filters_and_types(spark):
    t = dt.datetime(2025, 3, 4, 2, 30, 0)
    rows = [
        _card_row("0000000001 ", t),
        _card_row("0000000002", t, test="1"),
        _card_row("0000000003", t, route="51E", product="gr15"),
        _card_row("0000000004", None),
        _card_row(None, t),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["card_taps"])
    got = sorted(tapsrc.clean_card_taps(df).collect(), key=lambda r: (r.card_id is None, r.card_id or ""))
    assert [r.card_id for r in got] == ["0000000001", "0000000003", None]
    first = got[0]
    assert first.service_date == dt.date(2025, 3, 3) and first.service_sec == 86400 + 9000
    assert first.declared_block == "12" and first.declared_route == 51 and first.device == 1234
    assert first.tap_id == "0000000001_2025-03-03_95400"
    assert got[1].riders == 6 and got[1].declared_route == 51


def test_tap_validation_reasons(spark):
    t = dt.datetime(2025, 3, 4, 9, 0, 0)
    rows = [
        _card_row("1", t),
        _card_row("2", t, test="1"),
        _card_row(" ", t),
        _card_row("4", t, route="X1Y"),
        _card_row("5", t, bus="ABCD"),
        _card_row("6", t, route=None, bus=None, network=1),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["card_taps"])
    got = {r.card_id: r.reason for r in tapsrc.tap_validation(df).collect()}
    assert got == {"1": None, "2": "test_card", "": "no_card", "4": "bad_route", "5": "bad_bus", "6": None}


def test_cash_taps_one_per_bus_second(spark):
    ts = dt.datetime(2025, 3, 4, 8, 0, 0)
    trx = spark.createDataFrame(
        [
            (1, 10, 1, ts, "051234", "51", " 7 "),
            (1, 11, 1, ts, "051234", "51", " 7 "),
            (1, 12, 1, ts, "051235", "99999", "8"),
            (1, 13, 1, ts, None, "51", "9"),
            (1, 14, 1, ts, "051236", "51", "9"),
        ],
        SCHEMAS["cash_transactions"],
    )
    amt = spark.createDataFrame(
        [(1, 10, 1, Decimal("3.50")), (1, 11, 1, Decimal("7.00")), (1, 12, 1, Decimal("2.00")),
         (1, 13, 1, Decimal("3.50")), (1, 14, 1, Decimal("1.00"))],
        SCHEMAS["cash_amounts"],
    )
    got = sorted(tapsrc.cash_taps(trx, amt).collect(), key=lambda r: r.device)
    assert [(r.device, r.riders, r.declared_route, r.declared_block) for r in got] == [(1234, 1, 51, "7"), (1235, 1, 9999, "8")]
    assert got[0].card_id == "COMPT-2025-03-04-28800-1234" and got[0].network == 33
