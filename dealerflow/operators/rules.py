"""Business rules as a table operator.

A rule is an id, a Spark SQL predicate, an action and a message.  ``apply_rules``
evaluates every predicate on the incoming row in one projection and adds:

* ``rule_ids``: ascending ids of the rules whose predicate is true (null is false);
* ``inference``: the messages of those rules, in catalog order;
* ``prc``: ``REJECTED`` when a rejecting rule fires, else ``SUCCESS``;
* the columns that ``set`` and ``cut`` rules assign (the last firing rule wins).

Rows are never dropped; the verdict decides what reaches the targets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECT = "reject"
NOTE = "note"
SET = "set"
CUT = "cut"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    predicate: str
    message: str
    action: str = REJECT
    column: str | None = None
    value: str | None = None  # SQL expression for SET, a length for CUT


def _hit(i: int) -> str:
    return f"__hit{i}"


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    *,
    prc: str = "prc",
    rule_ids: str = "rule_ids",
    inference: str | None = "inference",
) -> DataFrame:
    hits = {_hit(i): F.coalesce(F.expr(r.predicate), F.lit(False)) for i, r in enumerate(rules)}
    staged = df.withColumns(hits)

    ids = F.array_sort(F.array_distinct(
        F.filter(
            F.array(*[F.when(F.col(_hit(i)), F.lit(r.rule_id)) for i, r in enumerate(rules)]),
            lambda x: x.isNotNull(),
        )
    ))
    rejecting = [F.col(_hit(i)) for i, r in enumerate(rules) if r.action == REJECT]
    any_reject = F.lit(False)
    for h in rejecting:
        any_reject = any_reject | h
    new_cols = {
        rule_ids: ids,
        prc: F.when(any_reject, F.lit("REJECTED")).otherwise(F.lit("SUCCESS")),
    }
    if inference:
        new_cols[inference] = F.concat_ws(
            " ", *[F.when(F.col(_hit(i)), F.lit(r.message)) for i, r in enumerate(rules) if r.message]
        )

    assigned: dict[str, object] = {}
    for i, r in enumerate(rules):
        if r.action == SET:
            current = assigned.get(r.column, F.col(r.column))
            assigned[r.column] = F.when(F.col(_hit(i)), F.expr(r.value)).otherwise(current)
        elif r.action == CUT:
            current = assigned.get(r.column, F.col(r.column))
            assigned[r.column] = F.when(F.col(_hit(i)), F.substring(F.col(r.column), 1, int(r.value))).otherwise(
                current
            )
    out = staged.withColumns({**assigned, **new_cols})
    return out.drop(*hits.keys())
