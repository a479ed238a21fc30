"""Each stock and parts-purchase rule on hand-made rows: firing, on the boundary, and with nulls.

The rows are made up for the test; only the columns the rules read are filled.
"""

from decimal import Decimal

from dealerflow.plans.stock import validate_inventory, validate_purchases
from dealerflow.sources.tables import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_inventory_rules(spark):
    cases = [  # line number, part number, quantity, rules that fire, verdict
        (1, "P100", None, [], "SUCCESS"),  # a snapshot's first line may lack a quantity
        (2, "P100", None, ["RN05"], "REJECTED"),
        (3, "P100", "0", ["RN06"], "REJECTED"),
        (4, "P100", "0.5", [], "SUCCESS"),
        (5, "X900", "1", ["RN01", "RN04", "RN07", "RN09"], "SUCCESS"),
        (6, None, "1", ["RN01", "RN03", "RN07", "RN08"], "REJECTED"),
        (1, None, None, ["RN01", "RN03"], "REJECTED"),
        (1, "X900", None, ["RN01", "RN04"], "SUCCESS"),
    ]
    feed = table(spark, "inventory_feed", [
        {"DLR_CODE": "D1", "DLI_PART_NUMBER": part, "DLI_QTY_ONHAND": quantity, "src_file": f"file {i}", "src_line": line}
        for i, (line, part, quantity, _, _) in enumerate(cases)
    ])
    catalog = table(spark, "part_master", [{"PART_NUMBER": "P100"}])
    found = {r.src_file: (r.rule_ids, r.prc) for r in validate_inventory(feed, catalog).collect()}
    assert found == {f"file {i}": (rules, verdict) for i, (*_, rules, verdict) in enumerate(cases)}


PURCHASE = {
    "DLR_CODE": "D1", "DPR_PURCHASE_QTY": "1", "DPR_PURCHASE_AMOUNT": "10", "DPR_WARRANTY_QTY": "1", "DPR_WARRANTY_AMOUNT": "5",
    "DPR_AUDI_WARRANTY_QTY": "2", "DPR_AUDI_WARRANTY_AMOUNT": "7", "DPR_RETURN_QTY": "0", "DPR_RETURN_AMOUNT": "0",
}


def bought(quantity, amount):
    return {"DPR_PURCHASE_QTY": quantity, "DPR_PURCHASE_AMOUNT": amount}


def test_purchase_rules(spark):
    cases = [  # changes to a clean row, rules that fire
        ({}, []),
        ({"DLR_CODE": "D9"}, ["RP01"]),
        ({"DLR_CODE": None}, ["RP01", "RP02", "RP07"]),
        ({"DPR_PURCHASE_QTY": None}, ["RP03"]),
        ({"DPR_WARRANTY_QTY": None, "DPR_AUDI_WARRANTY_QTY": None}, ["RP04"]),
        ({"DPR_WARRANTY_QTY": None}, []),
        ({"DPR_RETURN_QTY": None}, ["RP05"]),
        ({"DPR_PURCHASE_QTY": "0", "DPR_WARRANTY_QTY": "0", "DPR_AUDI_WARRANTY_QTY": "0"}, ["RP06"]),
        (bought("0", "-1"), ["RP08"]),
        (bought("0", "0"), []),
        (bought("-1", "0"), ["RP09"]),
        (bought("1", "-1"), ["RP10"]),
        (bought("1", "0"), []),
        (bought("-1", "1"), ["RP11"]),
        (bought("-1", "-1"), []),
        ({"DLR_CODE": "D2"}, ["RP12"]),
        ({"DLR_CODE": "D3", "DPR_MATERIAL_GRP5": "AU"}, ["RP13"]),
        ({"DLR_CODE": "D3", "DPR_MATERIAL_GRP5": "VW"}, []),
        ({"DLR_CODE": "D3"}, []),
    ]
    feed = table(spark, "parts_purchase_feed", [PURCHASE | change | {"src_file": "f.dat", "src_line": i} for i, (change, _) in enumerate(cases)])
    dealers = table(spark, "dealer_master", [
        {"DLR_CODE": "D1", "DLR_NAME": "One", "OEM_CODE": "VW"},
        {"DLR_CODE": "D2", "DLR_NAME": "Two", "OEM_CODE": "VW", "DUAL_DLR_CODE": "D3", "DIVISION_BRAND": "A"},
        {"DLR_CODE": "D3", "DLR_NAME": "Three", "OEM_CODE": "AU"},
    ])
    found = {r.src_line: r for r in validate_purchases(feed, dealers).collect()}
    assert {i: r.rule_ids for i, r in found.items()} == {i: rules for i, (_, rules) in enumerate(cases)}
    substituted = {"RP12", "RP13"}
    for r in found.values():
        assert (r.prc == "SUCCESS") == (set(r.rule_ids) <= substituted)
        if substituted & set(r.rule_ids):
            assert (r.DPR_WARRANTY_QTY, r.DPR_WARRANTY_AMOUNT) == (Decimal(2), Decimal(7))
