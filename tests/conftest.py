import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starforge.plans.context import AS_OF_CONF, LOADED_AT_CONF, RunContext
from starforge.schemas import RAW_TABLES

LOADED_AT = dt.datetime(2027, 1, 1)
AS_OF = dt.date(2027, 1, 1)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(LOADED_AT_CONF, LOADED_AT.strftime("%Y-%m-%d %H:%M:%S"))
    session.conf.set(AS_OF_CONF, AS_OF.isoformat())
    yield session


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="session")
def odd_run(spark, odd_dir):
    return RunContext.from_session(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con
