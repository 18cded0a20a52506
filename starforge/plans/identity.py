"""Linked customer identities across CRM and ERP extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_unsigned_id
from starforge.operators.graph import connected_components
from starforge.plans.context import RunContext
from starforge.plans.silver import CLEAN_DEMOGRAPHICS_SQL, CLEAN_LOCATIONS_SQL
from starforge.plans.sql_fragments import unsigned_id
from starforge.session import materialize


def customer_identity_clusters(run: RunContext) -> DataFrame:
    """Customer numbers grouped into identities by following CRM id-number links transitively.

    Nodes are customer numbers (CRM keys, right-trimmed, and the conformed ERP
    numbers) and readable CRM customer ids; each CRM row with both links its
    id to its number. A cluster is named by its smallest customer number in
    code-point order. Numbers seen only in ERP form clusters of their own.
    """
    crm = run.raw["crm_cust_info"].select(
        parse_unsigned_id(F.col("cst_id")).alias("id"), F.rtrim("cst_key").alias("number")
    )
    numbers = (
        crm.select("number")
        .unionByName(run.silver("erp_cust_az12").select(F.col("cid").alias("number")))
        .unionByName(run.silver("erp_loc_a101").select(F.col("cid").alias("number")))
        .where(F.col("number").isNotNull())
        .distinct()
    )
    links = crm.where(F.col("id").isNotNull() & F.col("number").isNotNull())
    # All numbers of one id are linked through the smallest of them.
    anchors = links.groupBy("id").agg(F.min("number").alias("anchor"))
    pairs = links.join(anchors, "id").select("number", "anchor")
    components = materialize(connected_components(pairs, "number", "anchor"), "identity-components")
    labelled = numbers.join(components.withColumnRenamed("node", "number"), "number", "left").select(
        "number", F.coalesce("component", "number").alias("cluster_number")
    )
    id_labels = anchors.join(components, anchors["anchor"] == components["node"], "left").select(
        F.coalesce("component", "anchor").alias("label")
    )
    sizes = labelled.groupBy("cluster_number").agg(F.count(F.lit(1)).alias("numbers_in_cluster"))
    ids = id_labels.groupBy(F.col("label").alias("cluster_number")).agg(F.count(F.lit(1)).alias("ids_in_cluster"))
    return (
        labelled.join(sizes, "cluster_number")
        .join(ids, "cluster_number", "left")
        .select(
            F.col("number").alias("customer_number"),
            "cluster_number",
            "numbers_in_cluster",
            F.coalesce("ids_in_cluster", F.lit(0)).cast("bigint").alias("ids_in_cluster"),
        )
    )


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
links AS (
  SELECT DISTINCT {unsigned_id('cst_id')} AS id, rtrim(cst_key, ' ') AS number FROM crm_cust_info
  WHERE {unsigned_id('cst_id')} IS NOT NULL AND cst_key IS NOT NULL),
numbers AS (
  SELECT rtrim(cst_key, ' ') AS number FROM crm_cust_info WHERE cst_key IS NOT NULL
  UNION SELECT cid FROM ({CLEAN_DEMOGRAPHICS_SQL}) d WHERE cid IS NOT NULL
  UNION SELECT cid FROM ({CLEAN_LOCATIONS_SQL}) l WHERE cid IS NOT NULL),
reach(start_number, number) AS (
  SELECT number, number FROM numbers
  UNION
  SELECT r.start_number, b.number FROM reach r JOIN links a ON a.number = r.number JOIN links b ON b.id = a.id),
clusters AS (
  SELECT start_number, min(number) AS cluster_number, count(DISTINCT number) AS numbers_in_cluster
  FROM reach GROUP BY start_number),
ids AS (
  SELECT r.start_number, count(DISTINCT l.id) AS ids_in_cluster
  FROM reach r JOIN links l ON l.number = r.number GROUP BY r.start_number)
SELECT c.start_number AS customer_number, c.cluster_number, c.numbers_in_cluster,
       coalesce(i.ids_in_cluster, 0) AS ids_in_cluster
FROM clusters c LEFT JOIN ids i USING (start_number)
"""
