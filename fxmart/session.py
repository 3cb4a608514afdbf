"""Run-level settings a job needs from its session: the run time and a shared work folder.

Jobs never read the clock inside a transform; they take one run time and stamp
it on every row they write (``loaded_at``, ``landed_at``, ``version``).
Intermediate tables and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``, never under a machine-local path.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def run_time(at: _dt.datetime | str | None = None) -> _dt.datetime:
    """The run's timestamp: ``at`` if given, else now (UTC, second resolution)."""
    if at is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return at


def stamp(at: _dt.datetime | str | None = None) -> Column:
    """The run time as a timestamp literal."""
    return F.lit(run_time(at)).cast("timestamp")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session runs every executor in one JVM on one machine, so
    when it has no checkpoint folder a fresh local one is set for it. A
    cluster session must name a folder every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxmart-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(parent: str, name: str) -> str:
    """A new, uniquely named folder path under ``parent`` for one call's scratch tables.

    Scratch tables are written there without overwriting, so nothing that
    existed before the call is ever replaced.
    """
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/fxmart/{name}-{uuid.uuid4().hex[:12]}"
