"""Stored feed profiles against exact counts, in one run and in several."""

import tempfile
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from dealerflow.plans.profiles import feed_profile_history, running_profiles, save_profiles
from dealerflow.sources.tables import FEED_COLUMNS, SCHEMAS, table_path

from .conftest import data


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_profiles_of_all_feeds_are_close_to_exact_counts(spark):
    got = {(r.feed, r.column_name, r.month): r for r in feed_profile_history(spark, data("sf0.01")).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cells = 0
    for feed, columns in FEED_COLUMNS.items():
        source = f"(SELECT *, strftime(file_ts, '%Y%m') AS m FROM '{table_path(data('sf0.01'), feed)}')"
        for c in [*columns, "src_file"]:
            months = con.execute(f"SELECT m, count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {source} GROUP BY m").fetchall()
            to_date = dict(con.execute(
                f"SELECT m, sum(count(*)) OVER (ORDER BY m) FROM (SELECT {c}, min(m) AS m FROM {source} WHERE {c} IS NOT NULL GROUP BY {c}) GROUP BY m").fetchall())
            for m, rows, nulls, distinct in months:
                r = got[feed, c, m]
                assert (r.rows, r.nulls) == (rows, nulls)
                assert close(r.distinct_values, distinct)
                assert close(r.distinct_to_date, max((n for k, n in to_date.items() if k <= m), default=0))
                cells += 1
    assert cells == len(got)


def test_runs_combine_and_can_be_repeated(spark):
    columns = FEED_COLUMNS["inventory_feed"]
    # Made-up deliveries: the second brings more rows of the first one's month.
    row = lambda value, month: (value, *[None] * (len(columns) - 1), "f", 1, datetime(2020, month, 28))
    table = lambda rows: spark.createDataFrame(rows, SCHEMAS["inventory_feed"])
    first, second = table([row("a", 1), row("", 1), row(None, 1)]), table([row("a", 1), row("b", 1), row("A", 3), row("a", 3)])
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for run, rows in (("1", first), ("2", second), ("2", second), ("3", second.limit(0))):
        save_profiles({"inventory_feed": rows}, store, run)
    rows = running_profiles(spark, store).filter(F.col("column_name").isin(columns[0], columns[1])).collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted([
        (columns[0], "202001", 5, 1, 3.0, 3.0), (columns[0], "202003", 2, 0, 2.0, 4.0),
        (columns[1], "202001", 5, 5, 0.0, 0.0), (columns[1], "202003", 2, 2, 0.0, 0.0)])
