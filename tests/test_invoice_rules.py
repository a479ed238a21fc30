"""Every invoice and order-level service rule on typed rows made up for these tests: one that meets it, one at its limit, one with nulls."""

import pytest
from pyspark.sql import functions as F

from dealerflow.operators.rules import apply_rules
from dealerflow.plans.invoice import FIRST_PASS_RULES, NINETY_DAYS_MS, STATUS_RULES, VERDICT_RULES
from dealerflow.plans.service import RO_VERDICT_RULES

NOW = 1735776000000
INVOICE = {
    **dict.fromkeys(("INV_OPEN_DATE", "INV_CLOSE_DATE", "CI_INV_CLOSE_DATE", "SYSDATE"), "long"),
    **dict.fromkeys(("INV_TOTAL_COST", "INV_TOTAL_PRICE", "INV_TOTAL_TAX", "ITM_QTY", "ITM_CORE_QTY", "ITM_UNIT_COST", "ITM_UNIT_PRICE", "ITM_UNIT_CORE_COST",
                     "ITM_UNIT_CORE_PRICE", "ITM_NET_COST", "ITM_NET_PRICE"), "double"),
    **dict.fromkeys(("TRANS_TYPE", "INV_RET_WHOLE_FLAG", "INV_PAYMENT_CODE", "DLR_NAME", "BILL_NUMBER", "BILL_POSTAL_CODE", "SHIP_FULL_NAME", "SHIP_CITY",
                     "SHIP_POSTAL_CODE", "ITM_PART_NUMBER", "ITM_PART_NUMBER_DMS", "ITM_EMP_ID", "ITM_PART_DESC", "IsDuplicate", "INV_REPAIR_ORDER_NUM",
                     "BILL_BUS_PERSON_FLAG", "ITM_OEM_SALE_FLAG", "ITM_CORE_FLAG", "ITM_TRANS_CLASS", "CLS_CODE", "CUST_RET_WHOLESALE_FLAG",
                     "ITM_WHOLESALE_FLAG", "TRANS_CODE"), "string"),
}
PART10 = "0123456789"
BATTERY, RETURNED = {"ITM_PART_DESC": "CAR BATTERY", "ITM_QTY": -1.0}, {"ITM_PART_DESC": "CORE RETURN", "ITM_QTY": -1.0}
SOLD = {"ITM_QTY": 1.0, "ITM_UNIT_PRICE": 1.0, "ITM_OEM_SALE_FLAG": "Y", "ITM_NET_PRICE": 1.0}
SHOP, PERSON = {"BILL_BUS_PERSON_FLAG": "1"}, {"BILL_BUS_PERSON_FLAG": "0"}
RETAIL, WHOLE = {"INV_RET_WHOLE_FLAG": "R"}, {"INV_RET_WHOLE_FLAG": "W"}


def longer(column, limit):
    return {column: "x" * (limit + 1)}, {column: "x" * limit}


#: Rule, values that meet it, values that just don't.
INVOICE_CASES = {
    "RI01": ({}, {"INV_CLOSE_DATE": 0}),
    "RI02": ({}, {"TRANS_TYPE": "CREDIT"}),
    "RI03": longer("INV_PAYMENT_CODE", 256),
    "RI04": ({"INV_CLOSE_DATE": NOW + 1}, {"INV_CLOSE_DATE": NOW}),
    "RI05": ({"INV_CLOSE_DATE": 4, "CI_INV_CLOSE_DATE": 5}, {"INV_CLOSE_DATE": 5, "CI_INV_CLOSE_DATE": 5}),
    "RI06": ({"INV_CLOSE_DATE": 5, "CI_INV_CLOSE_DATE": 5}, {"INV_CLOSE_DATE": 6, "CI_INV_CLOSE_DATE": 5}),
    "RI07": ({}, {"DLR_NAME": "D"}),
    "RI08": (RETAIL, WHOLE),
    "RI09": longer("BILL_NUMBER", 32),
    "RI10": longer("BILL_POSTAL_CODE", 60),
    "RI11": longer("SHIP_FULL_NAME", 256),
    "RI12": longer("SHIP_CITY", 60),
    "RI13": longer("SHIP_POSTAL_CODE", 60),
    "RI14": longer("ITM_PART_NUMBER", 40),
    "RI15": longer("ITM_PART_NUMBER_DMS", 60),
    "RI16": ({"ITM_QTY": -10000.5}, {"ITM_QTY": -10000.0}),
    "RI17": ({"ITM_QTY": 10000.5}, {"ITM_QTY": 10000.0}),
    "RI18": ({"ITM_QTY": 10.0, "ITM_UNIT_COST": 10000.5}, {"ITM_QTY": 10.0, "ITM_UNIT_COST": 10000.0}),
    "RI19": ({"ITM_UNIT_COST": 20000.5}, {"ITM_UNIT_COST": 20000.0}),
    "RI20": ({"ITM_UNIT_PRICE": 20000.5}, {"ITM_UNIT_PRICE": 20000.0}),
    "RI21": longer("ITM_EMP_ID", 30),
    "RI22": ({"ITM_PART_NUMBER": PART10 + "U"}, {"ITM_PART_NUMBER": PART10 + "UA"}),
    "RI23": (BATTERY | {"ITM_CORE_QTY": -1.0}, BATTERY | {"ITM_CORE_QTY": 0.0}),
    "RI24": (BATTERY | {"ITM_UNIT_CORE_COST": 1.0}, BATTERY | {"ITM_UNIT_CORE_COST": 0.0}),
    "RI25": (BATTERY | {"ITM_UNIT_CORE_PRICE": 1.0}, BATTERY | {"ITM_UNIT_CORE_PRICE": 0.0}),
    "RI26": (RETURNED | {"ITM_CORE_QTY": -1.0}, RETURNED | {"ITM_CORE_QTY": 0.0}),
    "RI27": (RETURNED | {"ITM_UNIT_CORE_COST": 1.0}, RETURNED | {"ITM_UNIT_CORE_COST": 1.0, "ITM_QTY": 0.0}),
    "RI28": (RETURNED | {"ITM_UNIT_CORE_PRICE": 1.0}, BATTERY | {"ITM_UNIT_CORE_PRICE": 1.0}),
    "RI29": ({"ITM_PART_NUMBER": PART10 + "X", "ITM_QTY": -1.0, "ITM_UNIT_COST": 2.0, "ITM_UNIT_PRICE": 2.0, "ITM_NET_COST": 1.0},
             {"ITM_PART_NUMBER": PART10 + "X", "ITM_QTY": -1.0, "ITM_UNIT_COST": 2.0, "ITM_UNIT_PRICE": 2.0, "ITM_NET_COST": 2.0}),
    "RI30": ({"INV_REPAIR_ORDER_NUM": "1"}, {}),
    "RI31": (SHOP, SHOP | {"INV_REPAIR_ORDER_NUM": "1"}),
    "RI32": (PERSON | {"INV_TOTAL_TAX": 1.0}, PERSON | {"INV_TOTAL_TAX": 0.0}),
    "RI33": (SHOP | WHOLE | {"TRANS_TYPE": "REPAIRORDER"}, SHOP | WHOLE | {"TRANS_TYPE": "CREDIT"}),
    "RI34": (PERSON | RETAIL, SHOP | RETAIL),
    "RI35": (PERSON | WHOLE | {"TRANS_TYPE": "CREDIT"}, PERSON | WHOLE | {"TRANS_TYPE": "REPAIRORDER"}),
    "RI36": (PERSON | {"INV_TOTAL_TAX": 0.0}, PERSON | RETAIL | {"INV_TOTAL_TAX": 0.0}),
    "RI37": longer("BILL_NUMBER", 32),
    "RI38": longer("BILL_POSTAL_CODE", 60),
    "RI39": (SOLD | {"INV_CLOSE_DATE": 0}, SOLD | {"INV_CLOSE_DATE": 0, "ITM_NET_PRICE": 0.0}),
    "RI40": (SOLD | {"INV_CLOSE_DATE": NOW - NINETY_DAYS_MS + 1}, SOLD | {"INV_CLOSE_DATE": NOW - NINETY_DAYS_MS}),
    "RI41": (PERSON | WHOLE | {"TRANS_TYPE": "CREDIT"}, PERSON | WHOLE | {"TRANS_TYPE": "REPAIRORDER"}),
    "RI42": (RETAIL | {"INV_TOTAL_TAX": 0.0}, WHOLE | {"INV_TOTAL_TAX": 0.0}),
    "RI43": ({"IsDuplicate": "Y"}, {"IsDuplicate": "N"}),
    "RI44": (PERSON | WHOLE | {"INV_TOTAL_TAX": 0.0}, PERSON | WHOLE | {"INV_TOTAL_TAX": 0.5}),
    "RI45": (WHOLE | {"INV_TOTAL_TAX": 0.0}, PERSON | WHOLE | {"INV_TOTAL_TAX": 0.0}),
    "RI46": (PERSON | WHOLE | {"TRANS_TYPE": "CREDIT"}, SHOP | WHOLE | {"TRANS_TYPE": "CREDIT"}),
    "RI47": (WHOLE | {"TRANS_TYPE": "CREDIT"}, WHOLE | {"TRANS_TYPE": "REPAIRORDER"}),
    "RI48": (PERSON | {"INV_TOTAL_TAX": 0.0}, PERSON | WHOLE | {"INV_TOTAL_TAX": 0.0}),
    **{f"RI{49 + i}": ({"TRANS_TYPE": kind}, {"TRANS_TYPE": kind + "S"}) for i, kind in enumerate(
        ["REPAIRORDER", "POINTOFSALE", "BACKORDER", "CREDIT", "RETURN", "REPAIRINTERNAL", "INTERNALPARTS"])},
}
ORDER = {
    **dict.fromkeys(("RO_CLOSE_DATE", "CI_RO_CLOSE_DATE", "RO_OPEN_DATE"), "long"), **dict.fromkeys(("TOTAL_REPAIR_ORDER_PRICE", "TOTAL_REPAIR_ORDER_COST"), "double"),
    **dict.fromkeys(("DLR_NAME", "RO_NUMBER", "VEH_VIN", "VEH_MAKE", "OPERATIONS_CLOB"), "string"),
}
ORDER_CASES = {
    "RS01": ({}, {"DLR_NAME": "D"}),
    "RS02": ({}, {"RO_NUMBER": "1"}),
    "RS03": ({}, {"RO_CLOSE_DATE": 0}),
    "RS04": ({"RO_CLOSE_DATE": 1356998399999}, {"RO_CLOSE_DATE": 1356998400000}),
    "RS05": ({"RO_CLOSE_DATE": 6, "CI_RO_CLOSE_DATE": 5}, {"RO_CLOSE_DATE": 5, "CI_RO_CLOSE_DATE": 5}),
    "RS06": ({}, {"RO_OPEN_DATE": 0}),
    "RS07": ({"RO_CLOSE_DATE": 4, "RO_OPEN_DATE": 5}, {"RO_CLOSE_DATE": 5, "RO_OPEN_DATE": 5}),
    "RS08": ({"TOTAL_REPAIR_ORDER_PRICE": 100000.0}, {"TOTAL_REPAIR_ORDER_PRICE": 99999.99}),
    "RS09": ({"TOTAL_REPAIR_ORDER_COST": 100000.0}, {"TOTAL_REPAIR_ORDER_COST": 99999.99}),
    "RS10": ({}, {"VEH_VIN": "V"}),
    "RS11": ({"VEH_VIN": "V" * 18}, {"VEH_VIN": "V" * 17}),
    "RS12": ({}, {"OPERATIONS_CLOB": "x"}),
    "RS20": ({"VEH_MAKE": "AUDI"}, {"VEH_MAKE": "VOLKSWAGEN"}),
}
#: Rules that hold where all values are missing.
ABSENT = {"RI01", "RI02", "RI07", "RS01", "RS02", "RS03", "RS06", "RS10", "RS12"}


@pytest.mark.parametrize("columns, cases, catalogs", [
    (INVOICE, INVOICE_CASES, (FIRST_PASS_RULES, STATUS_RULES, VERDICT_RULES)), (ORDER, ORDER_CASES, (RO_VERDICT_RULES,)),
])
def test_each_rule_holds_exactly_where_it_should(spark, columns, cases, catalogs):
    fixed = {"SYSDATE": NOW} if "SYSDATE" in columns else {}
    rows = [(rule, meets, *((fixed | values).get(c) for c in columns)) for rule, pair in cases.items() for meets, values in zip((True, False), pair)]
    rows.append(("nothing", False, *(fixed.get(c) for c in columns)))
    table = spark.createDataFrame(rows, "rule string, meets boolean, " + ", ".join(f"{c} {t}" for c, t in columns.items()))
    assert {r.rule_id for catalog in catalogs for r in catalog} == set(cases)
    for catalog in catalogs:
        own = {r.rule_id for r in catalog}
        for row in apply_rules(table, catalog).select("rule", "meets", F.col("rule_ids").alias("ids")).collect():
            if row.rule in own:
                assert (row.rule in row.ids) == row.meets, row
            elif row.rule == "nothing":
                assert set(row.ids) == ABSENT & own
