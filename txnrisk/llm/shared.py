"""Small helpers that several corpus operators use."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.session import work_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was.

    ``lower`` does this faster, but only for text that is all ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps read it
    rather than compute it again, also after an executor is lost."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number of its own for each row, also for equal rows.

    It is written, since rows read anew could be numbered otherwise.
    """
    return written(df.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows; otherwise
    Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
