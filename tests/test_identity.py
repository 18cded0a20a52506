"""Identity clusters against a union-find over the same links."""

from pyspark.sql import functions as F

from starforge.functions import parse_unsigned_id
from starforge.operators import graph
from starforge.plans.identity import customer_identity_clusters


def union_find_clusters(links, numbers):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in links:
        a, b = find(("id", i)), find(("n", n))
        if a != b:
            parent[a] = b
    members = {}
    for n in numbers:
        members.setdefault(find(("n", n)), []).append(n)
    ids = {}
    for i, _ in links:
        ids.setdefault(find(("id", i)), set()).add(i)
    out = {}
    for root, nums in members.items():
        for n in nums:
            out[n] = (min(nums), len(nums), len(ids.get(root, ())))
    return out


def test_clusters_match_union_find(odd_run):
    crm = odd_run.raw["crm_cust_info"].select(
        parse_unsigned_id(F.col("cst_id")).alias("i"), F.rtrim("cst_key").alias("n")
    ).collect()
    links = [(r.i, r.n) for r in crm if r.i is not None and r.n is not None]
    numbers = {r.n for r in crm if r.n is not None}
    numbers |= {r.cid for r in odd_run.silver("erp_cust_az12").collect() if r.cid is not None}
    numbers |= {r.cid for r in odd_run.silver("erp_loc_a101").collect() if r.cid is not None}
    want = union_find_clusters(links, numbers)
    got = {
        r.customer_number: (r.cluster_number, r.numbers_in_cluster, r.ids_in_cluster)
        for r in customer_identity_clusters(odd_run).collect()
    }
    assert got == want


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    # Made-up links forming one chain of 1,000 numbers.
    rounds = []
    lower = graph._lower_large
    monkeypatch.setattr(graph, "_lower_large", lambda links: rounds.append(1) or lower(links))
    links = spark.range(999).selectExpr("id AS l", "id + 1 AS r")
    found = graph.connected_components(links, "l", "r").collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
    assert len(rounds) <= 20


def test_components_ignore_nulls_repeats_and_self_links(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 5), (7, 7), (None, 3), (9, 8)], "l long, r long")
    found = {tuple(r) for r in graph.connected_components(links, "l", "r").collect()}
    assert found == {(1, 1), (2, 1), (5, 1), (8, 8), (9, 8)}
    assert graph.connected_components(links.limit(0), "l", "r").count() == 0
