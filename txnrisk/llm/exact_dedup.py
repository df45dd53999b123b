"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then if their first characters
are.  Each step looks closer, and only at the texts that still share what the
step before it compared, so the whole of a text is hashed only where another
may equal it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import ascii_lower, written

#: Characters that the second step compares.
PREFIX = 200
#: Shared lengths and starts are remembered by one bit each, in maps of so many
#: bits.  There are at least eight bits for each row, up to 128 MB in all, which
#: is what every task gets.  Two values that meet in one bit cost a needless
#: look at the next step and no more.
MAP_BITS = 1 << 15
MOST_MAPS = 1 << 15


def _with_shared(rows: DataFrame, value: Column, maps: int, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether another row may have the same ``value``.

    A null value is shared with no row.
    """
    slot = F.pmod(F.xxhash64(value), F.lit(maps * MAP_BITS))
    counted = rows.where(value.isNotNull()).groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    shared = counted.where("_n > 1").groupBy(F.floor(F.col("_slot") / MAP_BITS).alias("_map")).agg(
        F.bitmap_construct_agg(F.col("_slot") % MAP_BITS).alias("_bits"))
    found = rows.withColumn("_slot", F.when(value.isNotNull(), slot)).withColumn(
        "_map", F.floor(F.col("_slot") / MAP_BITS)).join(F.broadcast(shared), "_map", "left")
    byte = F.substring("_bits", (F.floor(F.col("_slot") % MAP_BITS / 8) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_slot") % 8).cast("int")) == 1
    return found.withColumn(flag, F.coalesce(bit, F.lit(False))).drop("_slot", "_map", "_bits")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each document: its id, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and the columns named in ``keep``.

    Texts are equal when identical after A-Z is lower-cased; null counts as
    empty.  The id names the document: rows that repeat the kept id are all
    kept, and rows without an id are kept only where no equal text has one.
    Columns in ``keep`` must not have one of the four names above.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("_text"), *keep)
    maps = min(MOST_MAPS, rows.count() * 8 // MAP_BITS + 1)
    length = F.octet_length("_text")
    start = F.struct(length, ascii_lower(F.substring("_text", 1, PREFIX)))
    rows = _with_shared(rows, length, maps, "_same_length")
    rows = _with_shared(rows, F.when(F.col("_same_length"), start), maps, "_same_start")

    # A text that no other can equal gets a name of its own instead of a hash.
    alone = F.concat(F.lit("-"), F.xxhash64(id_col).cast("string"))
    named = written(rows.select(F.col(id_col), *keep, F.when(
        F.col("_same_start"), F.sha2(ascii_lower(F.col("_text")), 256)).otherwise(alone).alias("_name")), "exact-names")
    groups = (named.where(~F.col("_name").startswith("-")).groupBy("_name")
              .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    # Written groups let Spark split the join where one text has very many copies.
    found = named.join(written(groups, "exact-groups"), "_name", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return found.select(id_col, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col(id_col).eqNullSafe(keep_id).alias("kept"), *keep)
