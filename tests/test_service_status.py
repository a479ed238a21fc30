"""Postconditions of the full service rule catalog on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from dealerflow.operators.rules import REJECT
from dealerflow.plans import service

from .conftest import data


@pytest.fixture(scope="module")
def status(spark):
    return service.service_status(spark, data("sf0.01")).cache()


def test_one_row_per_feed_row(spark, status):
    assert status.count() == spark.read.parquet(data("sf0.01") + "/repair_order_feed.parquet").count()


def test_verdict_follows_rejecting_rules(status):
    rejecting = [r.rule_id for r in service.SERVICE_RULES if r.action == REJECT]
    has_reject = F.arrays_overlap("rule_ids", F.array(*[F.lit(i) for i in rejecting]))
    assert status.filter(has_reject != (F.col("prc") == "REJECTED")).count() == 0


def test_each_fired_rule_leaves_its_message(status):
    for r in service.SERVICE_RULES:
        missing = status.filter(F.array_contains("rule_ids", r.rule_id) & ~F.col("inference").contains(r.message))
        assert missing.count() == 0, r.rule_id


def test_orders_without_operations_are_rejected(status):
    no_ops = status.filter(F.col("OPERATIONS_CLOB_IS_NULL") == "Y")
    assert no_ops.count() > 0
    assert no_ops.filter(~F.array_contains("rule_ids", "RS12") | (F.col("prc") != "REJECTED")).count() == 0
    assert no_ops.filter(F.col("operations") != 0).count() == 0


def test_order_flags_follow_operation_rules(status):
    for rule, flag in (("RS13", "RO_CUSTPAY_FLAG"), ("RS14", "RO_INTERNAL_FLAG"), ("RS15", "RO_WARRANTY_FLAG")):
        fired = F.array_contains("rule_ids", rule)
        assert status.filter(fired != (F.col(flag) == "Y")).count() == 0, rule


def test_express_orders_and_operation_defaults(status):
    assert status.filter(F.array_contains("rule_ids", "RS17") != F.col("RO_CLASS_TYPE").eqNullSafe(F.lit("EXP"))).count() == 0
    assert status.filter(~F.col("VALID_OPERATION_FLAG").isin(0, 1)).count() == 0
    assert status.filter(F.col("FILE_TIMESTAMP").isNull()).count() == 0


def test_flag_agreement_counts_orders_whose_flag_was_set_wrongly(spark):
    from pyspark.sql import functions as F

    from dealerflow.plans.service import flag_agreement, typed_orders, with_ro_flags
    from dealerflow.sources.tables import FEED_COLUMNS, SCHEMAS

    def order(line, clob):  # made-up repair orders for the test
        values = {"DEALER_CODE": "D1", "RO_NUMBER": f"R{line}", "TOTAL_CUST_PRICE": "50.00", "OPERATIONS_CLOB": clob}
        return tuple(values.get(c) for c in FEED_COLUMNS["repair_order_feed"]) + ("f.dat", line, None)

    paid = "OIL1~OIL CHANGE~C~MAINTENANCE~30~20~1~1~1"
    orders = with_ro_flags(typed_orders(spark.createDataFrame([order(1, paid), order(2, None), order(2, None)], SCHEMAS["repair_order_feed"])))
    right = {r.flag: tuple(r)[1:] for r in flag_agreement(orders).collect()}
    assert right == {"CUSTPAY": (3, 1, 1, 0), "INTERNAL": (3, 0, 0, 0), "WARRANTY": (3, 0, 0, 0)}
    wrong = {r.flag: r.disagreements for r in flag_agreement(orders.withColumn("RO_CUSTPAY_FLAG", F.lit("Y"))).collect()}
    assert wrong == {"CUSTPAY": 2, "INTERNAL": 0, "WARRANTY": 0}


def test_results_of_every_operation_reach_the_status(spark):
    from dealerflow.plans.service import full_service_status
    from dealerflow.sources.tables import DEALER_MASTER_SCHEMA, FEED_COLUMNS, RO_HISTORY_SCHEMA, SCHEMAS

    plain = "A~B~X~NONE~10~10~1~1"  # made-up operations for the test; the second one of each order meets the rule
    second = {
        "RS13": ("C~D~C~NONE~10~10~1~1", "CUSTPAY_FLAG", "Y"), "RS14": ("C~D~I~NONE~10~10~1~1", "INTERNAL_FLAG", "Y"),
        "RS15": ("C~D~W~NONE~10~10~1~1", "WARRANTY_FLAG", "Y"), "RS16": ("C~D~X~OIL,MAINTENANCE~10~10~1~1", "OPERATION_CATEGORY", "M"),
        "RS18": ("C~D~X~NONE~0~0~1~1", "VALID_OPERATION_FLAG", 0), "RS19": ("C~D~X~NONE~10~10~0~3", "SOPR_BILLED_LABOR_HRS", 3.0),
    }
    def order(line, clob):
        values = {"DEALER_CODE": "D1", "RO_NUMBER": f"R{line}", "OPERATIONS_CLOB": clob,
                  **{c: "50" for c in ("TOTAL_CUST_PRICE", "TOTAL_INTL_PRICE", "TOTAL_WARR_PRICE")}}
        return tuple(values.get(c) for c in FEED_COLUMNS["repair_order_feed"]) + ("f.dat", line, None)
    feed = spark.createDataFrame([order(i, f"{plain}|{clob}") for i, (clob, _, _) in enumerate(second.values())], SCHEMAS["repair_order_feed"])
    status = full_service_status(feed, spark.createDataFrame([], DEALER_MASTER_SCHEMA), spark.createDataFrame([], RO_HISTORY_SCHEMA))
    rows = {r.src_line: r for r in status.collect()}
    for i, (rule, (_, column, value)) in enumerate(second.items()):
        assert rule in rows[i].rule_ids
        assert rows[i].OPERATION_RESULTS[1][column] == value != rows[i].OPERATION_RESULTS[0][column]
        if rule != "RS19":
            assert rows[i][column] == value


def test_stored_parts_and_technicians_have_all_fields(spark):
    from dealerflow.plans.service import build_ro_parts, build_ro_technicians, typed_orders, with_ro_flags
    from dealerflow.sources.tables import FEED_COLUMNS, PART_CATEGORY_SCHEMA, PART_MASTER_SCHEMA, SCHEMAS

    technician, part = "T1;ann;lee;ann lee;1.5;2;80.00;A", "p1;filter;2;3.00;4.00;8.00;C;N;maker;7"  # made up for the test
    values = {"DEALER_CODE": "D1", "RO_NUMBER": "R1", "TOTAL_CUST_PRICE": "5", "OPERATIONS_CLOB": f"A~B~C{'~' * 16}{technician}~{part}|A~B~W"}
    feed = spark.createDataFrame([tuple(values.get(c) for c in FEED_COLUMNS["repair_order_feed"]) + ("f.dat", 1, None)], SCHEMAS["repair_order_feed"])
    orders = with_ro_flags(typed_orders(feed))
    master = spark.createDataFrame([("P1", "Oil filter", "I", "C1", "S")], PART_MASTER_SCHEMA)
    parts = {r.op_seq: r for r in build_ro_parts(orders, master, spark.createDataFrame([], PART_CATEGORY_SCHEMA)).collect()}
    assert [str(v) for v in parts[1][6:16]] == ["P1", "FILTER", "2.0", "3.00", "4.00", "8.00", "C", "N", "MAKER", "7"]
    assert (parts[1].PART_DESCRIPTION, parts[1].PART_INTG, parts[1].PART_SPG, parts[1].PCAT_CODE) == ("Oil filter", "I", "S", "C1")
    assert (parts[1].CUSTPAY_FLAG, parts[2].CUSTPAY_FLAG, parts[2].RO_CUSTPAY_FLAG, parts[2].part_seq) == ("Y", "N", "Y", None)
    technicians = {r.op_seq: r for r in build_ro_technicians(orders).collect()}
    assert [str(v) for v in technicians[1][6:14]] == ["T1", "ANN", "LEE", "ANN LEE", "1.5", "2.0", "80.00", "A"]
