"""Daily totals are written once for each finished day, across a restart, and late lines still count."""

from datetime import date, datetime, timezone
from decimal import Decimal

from dealerflow.sources.tables import SCHEMAS
from dealerflow.streaming import feeds


def deliver(spark, folder, lines):
    """Append one delivery file; ``lines`` holds (dealer, day of January 2024, price), made up for the test."""
    schema = SCHEMAS["invoice_feed"]
    rows = [
        {"DLR_CODE": dealer, "ITM_NET_PRICE": price, "src_file": "f.dat", "src_line": i, "file_ts": datetime(2024, 1, day, 12, tzinfo=timezone.utc)}
        for i, (dealer, day, price) in enumerate(lines)
    ]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def test_each_finished_day_is_written_once(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    run = lambda: feeds.dealer_daily_totals_stream(spark, source, sink, checkpoint)
    finished = lambda: sorted((r.DLR_CODE, r.delivery_day.day, r.lines) for r in spark.read.parquet(sink).filter("finished").collect())

    deliver(spark, source, [("D1", 1, "1.50"), ("D2", 1, None)])
    run()
    assert finished() == []
    deliver(spark, source, [("d1 ", 1, "2"), ("D1", 2, "4")])
    run()
    assert finished() == [("D1", 1, 2), ("D2", 1, 1)]
    deliver(spark, source, [("D1", 3, "x")])
    run()
    assert finished() == [("D1", 1, 2), ("D1", 2, 1), ("D2", 1, 1)]
    deliver(spark, source, [("D2", 1, "5")])  # late
    run()
    totals = {(r.DLR_CODE, r.delivery_day): (r.lines, r.net_price) for r in feeds.dealer_daily_totals(spark, sink).collect()}
    assert totals == {
        ("D1", date(2024, 1, 1)): (2, Decimal("3.50")), ("D2", date(2024, 1, 1)): (2, Decimal("5.00")),
        ("D1", date(2024, 1, 2)): (1, Decimal("4.00")), ("D1", date(2024, 1, 3)): (1, None),
    }
    assert {r.delivery_day.day for r in feeds.dealer_daily_totals(spark, sink, final_only=True).collect()} == {1, 2}
