"""Run context and the shared working folder.

A ``RunContext`` supplies every id and clock value a job stamps on its rows,
so a run is repeatable when the context is fixed.

Intermediate and output tables are written under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Ids and clocks of one batch run."""

    as_of: dt.date
    now: dt.datetime = field(default_factory=_now)
    batch_id: str = ""
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if not self.batch_id:
            object.__setattr__(self, "batch_id", "BATCH_" + self.now.strftime("%Y%m%d%H%M%S"))

    def job_id(self, target: str) -> str:
        """Deterministic job id per target within this run."""
        return "JOB_" + str(uuid.uuid5(uuid.NAMESPACE_URL, f"{self.run_id}/{target}"))

    @staticmethod
    def for_date(as_of: str | dt.date, now: dt.datetime | None = None) -> "RunContext":
        d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        return RunContext(as_of=d, now=now or _now())


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; a local session without one gets a new folder,
    which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for one run's tables, inside the shared folder."""
    return f"{shared_folder(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: it is computed once, survives lost executors, and Spark knows its size."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
