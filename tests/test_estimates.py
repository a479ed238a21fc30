"""Estimates and groupings against brute-force versions computed with pandas and numpy."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from dealerflow.functions.text import clean
from dealerflow.plans import identity
from dealerflow.sources.tables import Tables

from .conftest import data

ROOT = "sf0.01"


def _union_find_groups(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_dealer_groups_match_union_find(spark):
    root = data(ROOT)
    got = {r.dealer_code: (r.group_id, r.group_size) for r in identity.dealer_dual_groups(spark, root).collect()}
    dm = Tables(spark, root).dealer_master.select(clean("DLR_CODE").alias("c"), clean("DUAL_DLR_CODE").alias("d")).collect()
    nodes = {r.c for r in dm if r.c} | {r.d for r in dm if r.d}
    edges = [(r.c, r.d) for r in dm if r.c and r.d]
    assert got == _union_find_groups(nodes, edges)


def test_customer_clusters_match_union_find(spark):
    root = data(ROOT)
    got = {r.record_id: (r.cluster_id, r.cluster_size)
           for r in identity.customer_identity_clusters(spark, root).collect()}
    recs = identity.customer_records(Tables(spark, root)).collect()
    records = {r.record_id for r in recs}
    by_contact = defaultdict(list)
    for r in recs:
        if r.contact is not None:
            by_contact[r.contact].append(r.record_id)
    edges = [(ids[0], other) for ids in by_contact.values() for other in ids[1:]]
    assert got == _union_find_groups(records, edges)
