"""The invoice replay and the vehicle timeline against brute force on rows made up for these tests."""

import random
import tempfile
from datetime import datetime

import pytest

from dealerflow.plans import replay
from dealerflow.plans.invoice import MATCH_KEY
from dealerflow.plans.load import LoadRun
from dealerflow.plans.replay import replay_invoices
from dealerflow.plans.timeline import timeline, vehicle_events
from dealerflow.sources.tables import DEALER_MASTER_SCHEMA, INVOICE_COLUMNS, SCHEMAS

MONTHS = ["JAN", "FEB", "MAR", "APR"]


def invoice_rows():
    rng = random.Random(5)
    for i in range(300):
        values = {
            "DLR_CODE": "D1", "INV_NUMBER": rng.choice(["1", "2", None]), "INV_CLOSE_DATE": f"{rng.randrange(1, 4):02}-{rng.choice(MONTHS)}-2019",
            "ITM_PART_NUMBER": "P", "TRANS_TYPE": "credit", "ITM_LINE_NUM": str(rng.randrange(2)), "ITM_QTY": rng.choice(["1", "x"]), "ITM_NET_PRICE": "2.50",
        }
        yield values, i, datetime(rng.choice([2020, 2022, 2023]), rng.choice([1, 12]), rng.choice([1, 31]), 12)


def expected_target(rows):
    """Accepted lines, with one load for each year."""
    latest, target = {}, []
    for year in (2020, 2022, 2023):
        seen, accepted = set(), []
        for values, line, ts in sorted((r for r in rows if r[2].year == year), key=lambda r: (r[2], r[1])):
            content = tuple(values.items())
            key = tuple(values[k] for k in MATCH_KEY)
            day = datetime.strptime(values["INV_CLOSE_DATE"], "%d-%b-%Y")
            if content not in seen and not (None not in key and key in latest and day <= latest[key]):
                accepted.append((year, line, key, day))
            seen.add(content)
        for _, _, key, day in accepted:
            latest[key] = max(day, latest.get(key, day))
        target += accepted
    return sorted((year, line) for year, line, _, _ in target)


def test_replay_equals_brute_force_and_resumes(spark, monkeypatch):
    rows = list(invoice_rows())
    feed = spark.createDataFrame([(*(v.get(c) for c in INVOICE_COLUMNS), "INV_1.dat", i, ts) for v, i, ts in rows], SCHEMAS["invoice_feed"])
    dealers = spark.createDataFrame([("D1", "Dealer", *[None] * (len(DEALER_MASTER_SCHEMA) - 2))], DEALER_MASTER_SCHEMA)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    judge, loads = replay.validate_invoices, []
    def stopping(lines, *others):
        loads.append(1)
        if len(loads) == 2:
            raise RuntimeError("stopped")
        return judge(lines, *others)
    monkeypatch.setattr(replay, "validate_invoices", stopping)
    with pytest.raises(RuntimeError):
        replay_invoices(feed, dealers, out)
    first = LoadRun(spark, out, "2020")
    assert first.finished().keys() == {"invoice_verdicts", replay.TARGET}
    target = replay_invoices(feed, dealers, out)
    assert len(loads) == 4  # the year before the stop wasn't loaded again
    assert sorted((r.load_year, r.src_line) for r in target.collect()) == expected_target(rows)
    assert {(r.ITM_QTY, str(r.ITM_NET_PRICE)) for r in target.collect()} == {(1.0, "2.50"), (None, "2.50")}


def test_no_invoices_give_an_empty_target(spark):
    empty = spark.createDataFrame([], SCHEMAS["invoice_feed"])
    assert replay_invoices(empty, spark.createDataFrame([], DEALER_MASTER_SCHEMA), tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0


def test_timeline_equals_brute_force_with_ties_and_a_hot_vin(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["HOT"] * 8 + ["A", "B", "C"]), rng.choice(["SALE", "SERVICE", "TRADE"]), rng.randrange(30), rng.choice(["D1", "D2", None]),
             rng.choice([None, str(i)]), rng.choice([None, rng.randrange(1000)])) for i in range(3000)]
    rows = list({r[:5]: r for r in rows}.values())
    last = lambda x: (x is None, x)
    expected = []
    for vin in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == vin), key=lambda r: (r[2], r[1], last(r[3]), last(r[4])))
        for seq, r in enumerate(own, 1):
            before = max((o[5] for o in own if o[2] < r[2] and o[5] is not None), default=None)
            expected.append((vin, seq, *r[1:], before, None if None in (before, r[5]) else r[5] < before))
    events = spark.createDataFrame(rows, "VIN string, event string, event_date long, dealer_code string, ref string, odometer long")
    assert sorted(map(tuple, timeline(events).collect()), key=str) == sorted(expected, key=str)


def test_events_of_deals_and_orders(spark):
    deals = spark.createDataFrame([
        ("V1", "D1", "7", "01/02/2020", "12", "V2~X|v2 ~Y| ~Z|V3"), ("V4", "D1", "8", "02/30/2020", "12", None), ("V5", "D1", None, "1/2/2020", "1.5", None),
    ], "VIN string, DLR_CODE string, DEAL_NUMBER string, DELIVERY_DATE string, DELIVERY_ODOMETER string, TRADE_VEHICLES string")
    orders = spark.createDataFrame([("V1", "D2", "9", 5, "9" * 30), ("V1", "D2", "9", None, "1")],
                                   "VEH_VIN string, DEALER_CODE string, RO_NUMBER string, RO_CLOSE_DATE long, RO_ODOMETER_IN string")
    day = 1577923200000
    assert sorted(tuple(r) for r in vehicle_events(deals, orders).select("VIN", "event", "event_date", "odometer").collect()) == [
        ("V1", "SALE", day, 12), ("V1", "SERVICE", 5, None), ("V2", "TRADE", day, None), ("V3", "TRADE", day, None), ("V5", "SALE", day, None)]
