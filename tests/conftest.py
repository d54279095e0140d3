import datetime as dt
import os
import zlib
import tempfile

import pytest
from pyspark.sql import SparkSession

from equiframe.config import RECOMMENDED_SETTINGS


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("equiframe-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="equiframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A fresh folder below the shared checkpoint folder for one test."""
    from equiframe.config import new_run_dir
    return new_run_dir(spark, "test")


def quote_rows(spark, rows):
    """Feed rows from (ticker, date text, prc, ret[, permno[, loaded_at]]) tuples."""
    from equiframe.schemas import QUOTE_FEED
    out = []
    for row in rows:
        ticker, day, prc, ret = row[:4]
        permno = row[4] if len(row) > 4 else zlib.crc32((ticker or "").encode()) % 100000
        date = dt.date.fromisoformat(day)
        loaded = row[5] if len(row) > 5 else dt.datetime.combine(date, dt.time(22, 0))
        out.append((permno, date, ticker, f"{ticker} CORP", prc, ret, 100, loaded))
    return spark.createDataFrame(out, QUOTE_FEED)
