"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 data
sets (and the small ``odd`` set); it has no default.
"""

from __future__ import annotations

import datetime as dt
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tillroll.schemas import LIVE_SCHEMA, SHEET_SCHEMA
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "tillroll-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def sheet_frame(spark, rows):
    """A workbook sheet from tuples of text cells in sheet column order."""
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def live_frame(spark, rows):
    """Live rows from tuples (invoice, stock_code, description, quantity,
    invoice_date, price, customer_id, country, landed_at)."""
    full = [(i, s, d, q, t, p, c, co, c, None if q is None or p is None else q * p, la)
            for (i, s, d, q, t, p, c, co, la) in rows]
    return spark.createDataFrame(full, LIVE_SCHEMA)
