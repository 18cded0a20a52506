"""Keeping the warehouse up to date by deliveries instead of full refreshes.

A delivery brings some rows of some extracts. Its order lines and ERP rows are
cleansed and appended, its customers replace older records, and of products only
those that it touches get new validity dates. A register keeps each customer's
surrogate key for good, and products keep their numbers through new versions. So
fact rows with both keys stay as they are, and only new order lines and those that
lack a customer or product are joined. The star schema, the register and the list
of applied deliveries then change in one step, so readers never see two deliveries
mixed, and one that stopped halfway is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import category_id_of, product_code_of
from starforge.operators.dedupe import latest_per_key
from starforge.operators.lookup import sent_if_small
from starforge.operators.surrogate import assign_surrogate_key
from starforge.plans.context import RunContext
from starforge.plans.gold import current_products_with_categories, fact_rows, integrate_customers, link_sales, product_order
from starforge.plans.silver import build_silver_table, clean_products, customer_order
from starforge.schemas import GOLD_SCHEMAS
from starforge.session import discard, materialize
from starforge.sources.warehouse import REFRESH, Warehouse

REGISTER = "customer_keys"
APPLIED = "deliveries"
# Order lines that lack a customer or product so far, and the load id of their fact rows.
UNLINKED = "unlinked_sales"


def apply_delivery(run: RunContext, load_id: str) -> bool:
    """Bring ``run.warehouse`` up to date with the raw rows of ``run``; returns whether the delivery was new.

    ``run.raw`` holds the extracts that the delivery has rows of; the first one
    needs all six. Earlier lines meet customers and products that arrive later.
    """
    wh = run.warehouse
    applied = wh.read("gold", APPLIED) if wh.exists("gold", APPLIED) else None
    if applied is not None and not applied.where(F.col("load_id") == load_id).isEmpty():
        return False
    for table, rows in run.raw.items():
        wh.deliver("raw", table, rows, load_id)
        if table == "crm_cust_info":
            wh.write("silver", table, _merged_customers(run))
        elif table == "crm_prd_info":
            wh.write("silver", table, _merged_products(run))
        else:
            wh.deliver("silver", table, build_silver_table(table, run.raw, run.loaded_at, run.as_of), load_id)

    silver = wh.read_tables("silver", ["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
    staged = {REGISTER: wh.stage("gold", REGISTER, _registered(wh, silver["crm_cust_info"]))}
    keys = wh.staged("gold", REGISTER, staged[REGISTER])
    customers = integrate_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    staged["dim_customers"] = wh.stage("gold", "dim_customers", customers.join(keys, "customer_id").select(*GOLD_SCHEMAS["dim_customers"].names))
    staged["dim_products"] = wh.stage("gold", "dim_products", _numbered_products(wh, current_products_with_categories(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])))
    staged |= _linked_sales(wh, load_id, wh.staged("gold", "dim_products", staged["dim_products"]), keys)
    done = run.spark.createDataFrame([(load_id,)], "load_id string")
    staged[APPLIED] = wh.stage("gold", APPLIED, done if applied is None else applied.unionByName(done))
    wh.switch("gold", staged)
    for name in GOLD_SCHEMAS:
        wh.publish(name)
    return True


def _merged_customers(run: RunContext) -> DataFrame:
    """The newest record of each customer among the kept and the delivered ones."""
    arrived = build_silver_table("crm_cust_info", run.raw, run.loaded_at, run.as_of)
    if not run.warehouse.exists("silver", "crm_cust_info"):
        return arrived
    held = run.warehouse.read("silver", "crm_cust_info")
    return latest_per_key(held.unionByName(arrived), ["cst_id"], customer_order())


def _merged_products(run: RunContext) -> DataFrame:
    """Kept product versions, those of delivered products worked out anew from all their raw rows."""
    wh = run.warehouse
    code = F.col("prd_key")
    touched = run.raw["crm_prd_info"].select(_product(category_id_of(code), product_code_of(code)).alias("product")).distinct()
    history = wh.read("raw", "crm_prd_info").withColumn("product", _product(category_id_of(code), product_code_of(code)))
    renewed = clean_products(history.join(touched, "product", "left_semi").drop("product"), run.loaded_at)
    if not wh.exists("silver", "crm_prd_info"):
        return renewed
    held = wh.read("silver", "crm_prd_info").withColumn("product", _product(F.col("cat_id"), code))
    return held.join(touched, "product", "left_anti").drop("product").unionByName(renewed)


def _product(category: Column, code: Column) -> Column:
    """A product's category and code in one text that is never NULL."""
    return F.coalesce(F.concat(category, F.lit(" "), code), F.lit(""))


def _registered(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """The register of customer keys with new customers numbered by their ids, on from the highest key."""
    ids = customers.select(F.col("cst_id").alias("customer_id"))
    if not wh.exists("gold", REGISTER):
        return assign_surrogate_key(ids, [F.col("customer_id")], "customer_key")
    held = wh.read("gold", REGISTER)
    highest = held.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    new = assign_surrogate_key(ids.join(held, "customer_id", "left_anti"), [F.col("customer_id")], "customer_key")
    return held.unionByName(new.withColumn("customer_key", F.col("customer_key") + highest))


def _numbered_products(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """The product dimension: known products keep their numbers, new ones go on from the highest.

    A product may have several rows, which are told apart by their place among
    them. Rows never get fewer, as versions and categories are only added.
    """
    names, same = GOLD_SCHEMAS["dim_products"].names, _product(F.col("category_id"), F.col("product_key"))

    def placed(products: DataFrame, order: list[Column]) -> DataFrame:
        named = products.withColumn("product", same)
        return named.withColumn("place", F.row_number().over(Window.partitionBy("product").orderBy(*order)))

    if not wh.exists("gold", "dim_products"):
        return assign_surrogate_key(rows, product_order(), "product_number").select(*names)
    held = wh.read("gold", "dim_products")
    highest = held.agg(F.coalesce(F.max("product_number"), F.lit(0))).first()[0]
    numbers = placed(held, [F.col("product_number")]).select("product", "place", "product_number")
    joined = placed(rows, product_order()).join(numbers, ["product", "place"], "left")
    new = assign_surrogate_key(joined.where("product_number IS NULL").select(*rows.columns), product_order(), "product_number")
    new = new.withColumn("product_number", F.col("product_number") + highest)
    return joined.where("product_number IS NOT NULL").select(*names).unionByName(new.select(*names))


def _linked_sales(wh: Warehouse, load_id: str, dim_products: DataFrame, keys: DataFrame) -> dict[str, str | dict[str, str]]:
    """Staged folders of the fact and of the lines that still lack a customer or product.

    Fact rows with both keys are kept in the folders of earlier deliveries. After
    a refresh or a revision these can't be told from the others, so all lines are
    linked again.
    """
    kept, sales = wh.folders("gold", "fact_sales"), wh.folders("silver", "crm_sales_details")
    unlinked = kept.pop(UNLINKED, None)
    lines = wh.read("silver", "crm_sales_details")
    products = dim_products.select("product_key", "product_number")
    # Open lines are kept once, however many rows their product has.
    first = F.min("product_number").over(Window.partitionBy("product_key")) == F.col("product_number")
    lookup, more = sent_if_small(products.withColumn("first", first)), None
    if unlinked is None or unlinked in kept.values() or REFRESH in sales:
        kept, pending = {}, lines
    else:
        pending = wh.read("gold", UNLINKED)
        for folder in {folder for load, folder in sales.items() if load not in kept}:
            pending = pending.unionByName(wh.staged("silver", "crm_sales_details", folder))
        more = _further_rows(wh, [sales[load] for load in sales if load in kept], products)
    linked = materialize(link_sales(pending, lookup, keys), "linked-sales")
    lacking = (F.col("sls_cust_id").isNotNull() & F.col("customer_key").isNull()) | (F.col("sls_prd_key").isNotNull() & F.col("product_number").isNull())
    complete = fact_rows(linked.where(~lacking))
    added = wh.stage("gold", "fact_sales", complete if more is None else complete.unionByName(more))
    loads = kept | dict.fromkeys([load_id, *(load for load in sales if load not in kept)], added)
    loads[UNLINKED] = wh.stage("gold", "fact_sales", fact_rows(linked.where(lacking)))
    still = linked.where(lacking & F.coalesce("first", F.lit(True))).select(*lines.columns)
    staged = {"fact_sales": loads, UNLINKED: wh.stage("gold", UNLINKED, still)}
    discard(linked)
    return staged


def _further_rows(wh: Warehouse, folders: list[str], products: DataFrame) -> DataFrame | None:
    """Fact rows that complete lines gain because their product got another row, under a second category, say."""
    held = wh.read("gold", "dim_products").select("product_key", "product_number")
    new = products.join(held.select("product_number"), "product_number", "left_anti")
    new = materialize(new.join(held, "product_key", "left_semi").select("product_key", "product_number"), "further-products")
    if not folders or new.isEmpty():
        return None
    lines = None
    for folder in dict.fromkeys(folders):
        part = wh.staged("silver", "crm_sales_details", folder)
        lines = part if lines is None else lines.unionByName(part)
    found = link_sales(lines.join(sent_if_small(new.select("product_key").distinct()), F.col("sls_prd_key") == F.col("product_key"), "left_semi"), new, wh.read("gold", REGISTER))
    # Lines without their customer were not complete and are linked as a whole.
    return fact_rows(found.where("customer_key IS NOT NULL OR sls_cust_id IS NULL"))
