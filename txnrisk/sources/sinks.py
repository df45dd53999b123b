"""Writing result tables.

A table is written as Parquet.  Re-running a job within the same process
replaces the table it wrote before; a path that already existed when the
process started is never removed (``TableExists`` is raised instead), so a
caller decides what happens to older output.  Jobs that write several tables
into a folder they are given make a new run in it each time; ``current_run``
finds the last.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_written: set[str] = set()


class TableExists(FileExistsError):
    """The output path holds data this process did not write."""


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it.

    Reading back cuts the lineage: later steps start from the written files
    rather than recomputing the plan.
    """
    mode = "overwrite" if path in _written else "errorifexists"
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception as e:
        if "PATH_ALREADY_EXISTS" in str(e) or "already exists" in str(e):
            raise TableExists(path) from e
        raise
    _written.add(path)
    # A known schema saves the job that would look for it in the files.
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)
    return reader.parquet(path)


def new_run(output_path: str) -> str:
    """A fresh folder below ``output_path`` for all tables of one run.

    Runs never touch each other's files, so readers of the last one aren't
    disturbed; :func:`finish_run` then makes the new one current.
    """
    return f"{output_path.rstrip('/')}/run-{uuid.uuid4().hex}"


def finish_run(spark: SparkSession, output_path: str, run: str) -> None:
    """Make ``run`` the current one of ``output_path``."""
    name = run.rpartition("/")[2]
    spark.createDataFrame([(name, time.time_ns())], "run string, finished long").coalesce(1) \
        .write.mode("append").parquet(f"{output_path.rstrip('/')}/runs")


def current_run(spark: SparkSession, output_path: str) -> str:
    """The folder of the run that finished last."""
    runs = spark.read.parquet(f"{output_path.rstrip('/')}/runs")
    return f"{output_path.rstrip('/')}/{runs.agg(F.max_by('run', 'finished')).first()[0]}"
