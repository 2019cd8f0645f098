from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import data_root
from wagebasket.session import SESSION_SETTINGS, STARTUP_SETTINGS


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    for k, v in {**STARTUP_SETTINGS, **SESSION_SETTINGS}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wagebasket-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def data_folder():
    return lambda name: f"{data_root()}/{name}"
