"""Runnable jobs: each takes a Spark session and the folder holding the raw extracts.

A job reads the six raw extracts from ``source_dir`` (one Parquet file or
folder per table), derives whatever silver and gold plans it needs, and returns
its result as a DataFrame. Jobs that refresh a layer also write their tables
under the warehouse root (``starforge.warehouse.root``, by default a folder
under ``spark.sql.warehouse.dir``). The run's load time and as-of date come
from ``starforge.run.loadedAt`` and ``starforge.run.asOf`` when set.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import catalog, discovery, estimates, forecast, identity, profiling, quality, quarantine, refresh, reports, segments
from starforge.plans.context import RunContext, run_settings

Job = Callable[[SparkSession, str], DataFrame]


def _job(build: Callable[[RunContext], DataFrame]) -> Job:
    @functools.wraps(build)
    def run_job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(RunContext.from_session(spark, source_dir))

    return run_job


# Silver and gold refreshes (write tables).
typed_load = _job(refresh.typed_load_tables)
clean_customers = _job(refresh.clean_customers)
clean_products = _job(refresh.clean_products)
clean_sales = _job(refresh.clean_sales)
clean_demographics = _job(refresh.clean_demographics)
clean_locations = _job(refresh.clean_locations)
clean_categories = _job(refresh.clean_categories)
refresh_silver = _job(refresh.refresh_silver)
refresh_gold = _job(refresh.refresh_gold)
patch_create_dates = _job(refresh.patch_create_dates)
retype_birthdate = _job(refresh.retype_birthdate)
customer_lookup = _job(refresh.customer_lookup)
quality_check_suite = _job(refresh.quality_check_suite)
quarantine_unreadable_rows = _job(quarantine.quarantine_unreadable_rows)
gold_data_catalog = _job(catalog.gold_data_catalog)


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the customer dimension of a fresh run."""
    run = RunContext.from_session(spark, source_dir)
    return run.warehouse.write("gold", "dim_customers", run.dim_customers())


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the product dimension of a fresh run."""
    run = RunContext.from_session(spark, source_dir)
    return run.warehouse.write("gold", "dim_products", run.dim_products())


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both dimensions and the fact of one run, so keys agree, and return the fact."""
    run = RunContext.from_session(spark, source_dir)
    return refresh.write_gold_layer(run)["fact_sales"]


# Quality checks (read only).
raw_customer_key_check = _job(quality.raw_customer_key_check)
product_id_check = _job(quality.product_id_check)
current_product_grain_check = _job(quality.current_product_grain_check)
customer_join_grain_check = _job(quality.customer_join_grain_check)
column_domains = _job(quality.column_domains)
gender_mapping_preview = _job(quality.gender_mapping_preview)
measure_repair_preview = _job(quality.measure_repair_preview)
gender_source_reconciliation = _job(quality.gender_source_reconciliation)
orphan_sales = _job(quality.orphan_sales)
orphan_demographics = _job(quality.orphan_demographics)
orphan_locations = _job(quality.orphan_locations)
fact_foreign_key_check = _job(quality.fact_foreign_key_check)
untrimmed_values = _job(quality.untrimmed_values)
unparseable_create_dates = _job(quality.unparseable_create_dates)
product_cost_check = _job(quality.product_cost_check)
product_validity_order_check = _job(quality.product_validity_order_check)
compact_order_date_check = _job(quality.compact_order_date_check)
sales_date_sequence_check = _job(quality.sales_date_sequence_check)
sales_measure_check = _job(quality.sales_measure_check)
nonpositive_price_check = _job(quality.nonpositive_price_check)
birthdate_range_check = _job(quality.birthdate_range_check)

# Reports.
customer_sales_summary = _job(reports.customer_sales_summary)
top_customers = _job(reports.top_customers)
new_customers_by_month = _job(reports.new_customers_by_month)
cohort_retention = _job(reports.cohort_retention)
repeat_customer_rate = _job(reports.repeat_customer_rate)
customer_churn_by_year = _job(reports.customer_churn_by_year)
order_summary = _job(reports.order_summary)
shipping_lag_by_month = _job(reports.shipping_lag_by_month)
late_shipments = _job(reports.late_shipments)
monthly_sales_trend = _job(reports.monthly_sales_trend)
yearly_sales_growth = _job(reports.yearly_sales_growth)
cumulative_monthly_sales = _job(reports.cumulative_monthly_sales)
product_performance_by_year = _job(reports.product_performance_by_year)
top_products_per_year = _job(reports.top_products_per_year)
product_revenue_concentration = _job(reports.product_revenue_concentration)
product_pair_counts = _job(reports.product_pair_counts)
sales_at_product_version = _job(reports.sales_at_product_version)
product_cost_changes = _job(reports.product_cost_changes)
margin_at_version_cost = _job(reports.margin_at_version_cost)
sales_by_country_year = _job(reports.sales_by_country_year)
sales_by_age_band = _job(reports.sales_by_age_band)
sales_by_gender_marital = _job(reports.sales_by_gender_marital)
category_sales_share = _job(reports.category_sales_share)
product_line_sales = _job(reports.product_line_sales)
category_year_pivot = _job(reports.category_year_pivot)
sales_rollup = _job(reports.sales_rollup)
product_margin_by_category = _job(reports.product_margin_by_category)
customer_source_coverage = _job(reports.customer_source_coverage)
customer_identity_clusters = _job(identity.customer_identity_clusters)
customer_rfm_segments = _job(segments.customer_rfm_segments)
monthly_sales_forecast = _job(forecast.monthly_sales_forecast)

customer_lifetime_value = _job(reports.customer_lifetime_value)
product_sales_summary = _job(reports.product_sales_summary)
sales_layer_reconciliation = _job(reports.sales_layer_reconciliation)

# What columns say about each other.
discover_keys = _job(discovery.discover_keys)
discover_references = _job(discovery.discover_references)
orphan_number_repairs = _job(discovery.orphan_number_repairs)

# Profiles and estimates.
raw_column_profile = _job(profiling.raw_column_profile)
duplicate_raw_rows = _job(profiling.duplicate_raw_rows)
approx_column_cardinality = _job(profiling.approx_column_cardinality)
approx_distinct_customers_by_month = _job(estimates.approx_distinct_customers_by_month)
approx_order_value_quantiles = _job(estimates.approx_order_value_quantiles)
approx_top_products = _job(estimates.approx_top_products)
sampled_yearly_sales = _job(estimates.sampled_yearly_sales)


def warehouse_refresh_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CSV extracts in ``source_dir`` (one file or folder per table, named after it), then refresh all layers.

    Returns the rows written per layer and table; the warehouse root, load
    time and as-of date come from the session settings.
    """
    loaded_at, as_of, warehouse = run_settings(spark, source_dir)
    # A glob alternation matches either `<table>.csv` or a `<table>/` folder of parts, on any file system.
    base = source_dir.rstrip("/")
    paths = {table: f"{base}/{table}{{.csv,}}" for table in refresh.RAW_TABLES}
    return refresh.warehouse_refresh(spark, paths, warehouse, loaded_at, as_of)
