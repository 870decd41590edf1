import os
import sys
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
# Python workers inherit the environment: let them import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(REPO), os.environ.get("PYTHONPATH", "")) if p)
sys.path.insert(0, str(REPO))
# Collected timestamps come back as naive datetimes in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()

from pyspark.sql import SparkSession

from candlewick import session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[4]").appName("candlewick-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.configure(s)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


T0 = datetime(2024, 1, 1, 10, 0, 0, tzinfo=timezone.utc)


def at(seconds: float, base: datetime = T0) -> datetime:
    return base + timedelta(seconds=seconds)


TICK_DDL = "symbol string, price double, volume double, ts timestamp, seq long"


def make_ticks(spark, rows, symbol="AAPL", base=T0):
    """Ticks from (offset seconds, price, volume) in arrival order; seq is the position."""
    data = [(symbol, float(p), None if v is None else float(v), at(o, base), i + 1)
            for i, (o, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, TICK_DDL)


def _utc(v):
    if isinstance(v, datetime) and v.tzinfo is None:
        return v.replace(tzinfo=timezone.utc)
    return v


def rows_of(df, *cols):
    return sorted(tuple(_utc(r[c]) for c in cols) for r in df.collect())
