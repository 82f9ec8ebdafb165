"""Shared parameters and session helpers.

No operator reads the wall clock: every time-relative question takes an
explicit ``as_of`` instant, which defaults to the end of the reporting period.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Reporting instant used when a caller gives none (UTC).
DEFAULT_AS_OF = _dt.datetime(2026, 1, 9, 0, 0, 0)

# Named trailing ranges understood by the range filter; anything else is 24h.
RANGES = {"24h": _dt.timedelta(hours=24), "7d": _dt.timedelta(days=7), "30d": _dt.timedelta(days=30)}

SECONDS_PER_DAY = 86400


def as_timestamp(value) -> _dt.datetime:
    """Accept a datetime or an ISO text and return a naive UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value) -> Column:
    """A UTC instant as a timestamp literal, independent of any time zone setting."""
    moment = as_timestamp(value)
    return F.timestamp_micros(
        F.lit(calendar.timegm(moment.timetuple()) * 1_000_000 + moment.microsecond)
    )


def since_instant(as_of, range_name: str | None):
    """Lower bound of the named trailing range; None for ``all``."""
    if range_name == "all":
        return None
    delta = RANGES.get(range_name, RANGES["24h"])
    return as_timestamp(as_of) - delta


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on.

    Timestamps are rendered and bucketed in UTC. Everything else (AQE, shuffle
    partitions, broadcast threshold) is left to the cluster's configuration.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


# Applications that already have this package on their executors.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Functions that run inside tasks are found by name there, so a session
    started from any folder can run them.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="edgewatch-"), "edgewatch-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate and job output tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir); both
    name storage that every executor can reach. Raises when neither is set, so
    a job never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/edgewatch/{job}/{uuid.uuid4().hex}"
