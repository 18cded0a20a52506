"""Run parameters shared by every job of one refresh."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.raw import read_raw_tables
from starforge.sources.warehouse import Warehouse

# Session settings that fix one run's clock and where its tables go.
LOADED_AT_CONF = "starforge.run.loadedAt"
AS_OF_CONF = "starforge.run.asOf"
WAREHOUSE_CONF = "starforge.warehouse.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


@dataclass
class RunContext:
    """One run: the raw extracts it reads, its load time and its as-of date.

    The clock is an input: every table of a run is stamped with the same
    ``loaded_at`` and every "in the future" test uses the same ``as_of``.
    """

    spark: SparkSession
    raw: dict[str, DataFrame]
    loaded_at: dt.datetime
    as_of: dt.date
    warehouse: Warehouse | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(
        cls,
        spark: SparkSession,
        source_dir: str,
        loaded_at: dt.datetime | None = None,
        as_of: dt.date | None = None,
    ) -> RunContext:
        now = dt.datetime.now().replace(microsecond=0)
        return cls(spark, read_raw_tables(spark, source_dir), loaded_at or now, as_of or now.date())

    @classmethod
    def from_session(cls, spark: SparkSession, source_dir: str) -> RunContext:
        """A run over ``source_dir`` whose clock and warehouse come from the session settings.

        ``starforge.run.loadedAt`` (``yyyy-MM-dd HH:mm:ss``) and
        ``starforge.run.asOf`` (``yyyy-MM-dd``) default to the current time;
        ``starforge.warehouse.root`` defaults to a folder under
        ``spark.sql.warehouse.dir`` named after the source folder.
        """
        loaded_at, as_of_date, warehouse = run_settings(spark, source_dir)
        return cls(spark, read_raw_tables(spark, source_dir), loaded_at, as_of_date, warehouse)

    @classmethod
    def from_warehouse(
        cls, spark: SparkSession, root: str, loaded_at: dt.datetime | None = None, as_of: dt.date | None = None
    ) -> RunContext:
        """A run over tables already written under ``root``: raw, silver and gold are read, not rebuilt.

        Reports then scan the published Parquet tables (pruned and filtered at
        the scan) instead of recomputing cleansing and surrogate keys.
        """
        from starforge.schemas import GOLD_TABLES, RAW_TABLES

        warehouse = Warehouse(spark, root)
        now = dt.datetime.now().replace(microsecond=0)
        run = cls(
            spark, warehouse.read_tables("raw", RAW_TABLES), loaded_at or now, as_of or (loaded_at or now).date(), warehouse
        )
        run.adopt("silver", warehouse.read_tables("silver", RAW_TABLES))
        run.adopt("gold", warehouse.read_tables("gold", GOLD_TABLES))
        return run

    def memo(self, key: str, build):
        """Build a DataFrame once per run and reuse the same plan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def adopt(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Use written tables for the rest of the run instead of recomputing their plans."""
        for name, df in tables.items():
            self._memo[f"{layer}:{name}"] = df

    def silver(self, table: str) -> DataFrame:
        """The cleansed plan of one extract (not written)."""
        from starforge.plans.silver import build_silver_table

        return self.memo(f"silver:{table}", lambda: build_silver_table(table, self.raw, self.loaded_at, self.as_of))

    def dim_customers(self) -> DataFrame:
        from starforge.plans.gold import build_dim_customers

        return self.memo(
            "gold:dim_customers",
            lambda: build_dim_customers(
                self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
            ),
        )

    def dim_products(self) -> DataFrame:
        from starforge.plans.gold import build_dim_products

        return self.memo(
            "gold:dim_products",
            lambda: build_dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")),
        )

    def fact_sales(self) -> DataFrame:
        from starforge.plans.gold import build_fact_sales

        return self.memo(
            "gold:fact_sales",
            lambda: build_fact_sales(self.silver("crm_sales_details"), self.dim_products(), self.dim_customers()),
        )


def run_settings(spark: SparkSession, source_dir: str) -> tuple[dt.datetime, dt.date, Warehouse]:
    """The load time, as-of date and warehouse a run over ``source_dir`` uses, from the session settings."""
    loaded = _conf(spark, LOADED_AT_CONF)
    as_of = _conf(spark, AS_OF_CONF)
    loaded_at = dt.datetime.fromisoformat(loaded) if loaded else dt.datetime.now().replace(microsecond=0)
    as_of_date = dt.date.fromisoformat(as_of) if as_of else loaded_at.date()
    root = _conf(spark, WAREHOUSE_CONF)
    if root is None:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        source = source_dir.rstrip("/")
        # Folders of equal names elsewhere have tables of their own.
        root = f"{base}/starforge/{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return loaded_at, as_of_date, Warehouse(spark, root)


def render_sql(sql: str, loaded_at: dt.datetime, as_of: dt.date) -> str:
    """Fill the run parameters of a DuckDB statement."""
    return sql.replace("__LOADED_AT__", loaded_at.strftime("%Y-%m-%d %H:%M:%S")).replace(
        "__AS_OF__", as_of.isoformat()
    )
