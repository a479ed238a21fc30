"""Delivered text lines against a parser that goes character by character.  All lines are made up for these tests."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from dealerflow.plans.delivery import ingest, load_delivery
from dealerflow.plans.load import LoadRun
from dealerflow.sources.delivery import feed_rows, parse_lines, read_lines
from dealerflow.sources.tables import DELIVERY_LINES_SCHEMA, FEED_COLUMNS, read_table

from .conftest import data


def brute_force(line):
    """Fields of a parts-purchase line (11 fields), and what is wrong with it."""
    line = (line or "").removesuffix("\r")
    if not line.strip(" "):
        return None, "blank"
    fields, i = [], 0
    while True:
        value = ""
        if line[i : i + 1] == '"':
            i += 1
            while line[i : i + 1] != '"' or line[i : i + 2] == '""':
                if i >= len(line):
                    return None, "bad_quote"
                i += 2 if line[i] == '"' else 1
                value += line[i - 1]
            i += 1
            if i < len(line) and line[i] != "|":
                return None, "bad_quote"
        else:
            while i < len(line) and line[i] != "|":
                value += line[i]
                i += 1
        fields.append(value or None)
        if i >= len(line):
            return (fields, None) if len(fields) == 11 else (None, "field_count")
        i += 1


def test_fields_and_errors_equal_brute_force(spark):
    rng = random.Random(4)
    pieces = ['"', '""', "|", "a", " ", '"b"', '"c|d"', '"x""y"', "é\t", "\r", "||"]
    lines = [None, "", "  ", "\r", " \r", "|" * 10, "|" * 10 + "\r", '""' + "|" * 10, "\n|" + "|" * 9, '"' + 'q""|' * 60_000 + '"' + "|" * 10, "z" * 300_000]
    lines += ["|".join("".join(rng.choices(pieces, k=rng.randrange(3))) for _ in range(rng.choice([9, 10, 11]))) for _ in range(3000)]
    lines += ["|".join(rng.choice(['"a|b"', "c", "", '"""d"""', ' "e" ']) for _ in range(11)) for _ in range(300)]
    rows = [("DPR_1.dat", i, None, line) for i, line in enumerate(lines)]
    got = {r.src_line: (r.fields, r.error) for r in parse_lines(spark.createDataFrame(rows, DELIVERY_LINES_SCHEMA)).collect()}
    expected = {i: brute_force(line) for i, line in enumerate(lines)}
    assert {error for _, error in expected.values()} == {None, "blank", "bad_quote", "field_count"}
    assert got == expected


def test_feeds_follow_the_file_name(spark):
    rows = [(name, 1, None, "|".join(["1"] * len(FEED_COLUMNS[table]))) for name, table in (
        ("VS_1.dat", "vehicle_sales_feed"), ("INV_1", "invoice_feed"), ("INVT_1", "inventory_feed"), ("SRV_1_2", "repair_order_feed"))]
    parsed = parse_lines(spark.createDataFrame(rows + [("XY_1", 1, None, ""), (None, 1, None, "a")], DELIVERY_LINES_SCHEMA))
    assert {(r.src_file, r.feed, r.error) for r in parsed.collect()} == {
        ("VS_1.dat", "vehicle_sales", None), ("INV_1", "invoice", None), ("INVT_1", "inventory", None), ("SRV_1_2", "service", None),
        ("XY_1", None, "unknown_feed"), (None, None, "unknown_feed")}
    assert feed_rows(parsed, "inventory_feed").columns == [*FEED_COLUMNS["inventory_feed"], "src_file", "src_line", "file_ts"]
    assert feed_rows(parsed, "inventory_feed").count() == 1


def test_line_numbers_of_files_read_in_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = {f"INV_{k}.dat": [f"{k} {i}" + "x" * (i % 90) for i in range(n)] for k, n in enumerate([4000, 1, 700])}
    for name, content in lines.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("\r\n".join(content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        raw = read_lines(spark, folder)
        got = {(r.src_file, r.src_line): r.line for r in raw.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i + 1): line + "\r" * (i + 1 < len(content)) for name, content in lines.items() for i, line in enumerate(content)}


def test_a_first_load_of_text_files_accounts_for_every_line(spark):
    out, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ["dealer_master", "part_master", "part_category"]:
        os.symlink(f"{data('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")  # no earlier targets
    lines = read_table(spark, data("sf0.001"), "delivery_lines")
    other = spark.createDataFrame([("NEW_1.dat", 1, None, "a|b")], DELIVERY_LINES_SCHEMA)
    files = load_delivery(lines.unionByName(other), root, out, "r1").collect()
    assert all(f.lines == f.quarantined + f.accepted + f.rejected for f in files)
    assert sum(f.lines for f in files) == lines.count() + 1 and sum(f.accepted for f in files) > 0
    assert [(f.lines, f.quarantined) for f in files if f.feed is None] == [(1, 1)]
    assert spark.read.parquet(f"{out}/deliveries/run_id=r1/quarantine").count() == sum(f.quarantined for f in files)
    run = LoadRun(spark, out, "r1", "avro")
    fact = run.read("targets", "invoice_fact")
    assert fact.count() == run.read("status", "invoice_verdicts").filter(F.col("prc") == "SUCCESS").count() > 0
    assert any(name.endswith(".avro") for name in os.listdir(f"{out}/targets/invoice_fact/run_id=r1"))


def test_lines_that_get_lost_raise_an_error(spark, monkeypatch):
    from dealerflow.plans import delivery

    monkeypatch.setattr(delivery, "quarantined", lambda parsed: parsed.select("src_file").limit(0))
    lines = spark.createDataFrame([("DPR_1.dat", 1, None, "a|b")], DELIVERY_LINES_SCHEMA)
    with pytest.raises(ValueError, match="1 lines were delivered, but 0 stored"):
        ingest(lines, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
