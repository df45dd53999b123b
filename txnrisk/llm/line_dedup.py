"""Removing runs of lines that stood in an earlier place already.

The unit is a window: the lines from one line on, until they hold a minimum
number of words, or the lines up to one line, back to that number.  The second
kind takes in short lines at the end of a repeat.  Winnowing picks from each window the line with the smallest
hash as its fingerprint.  Equal windows have equal fingerprints, so only
windows whose fingerprint also stands in another place can be repeats.  From
those places matches are extended both ways, to every window around the
fingerprint, and windows that stand in a later repeat lose their lines.
Overlapping windows make up longer runs, so nothing is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.shared import WORD, free_name, written

#: Words that a run of lines must hold to count as a repeat: shorter lines,
#: such as headings or answers, recur by chance.
MIN_WORDS = 8


def _document(id_col: str, text_col: str):
    return F.xxhash64(id_col, text_col)


def line_windows(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """Every window of the documents: where it starts and ends, its fingerprint
    with the line it was taken from, and a hash of all of its lines."""
    # Equal rows must not mix their lines; the row's number only tells them apart.
    rows = docs.select(F.col(id_col).alias("id"), _document(id_col, text_col).alias("document"),
                       F.monotonically_increasing_id().alias("row"), F.split(text_col, "\n").alias("lines"))
    lines = rows.select("id", "document", "row", F.posexplode("lines").alias("line", "text"))
    lines = lines.select("id", "document", "row", "line", F.xxhash64(F.trim("text")).alias("hash"),
                         F.regexp_count("text", F.lit(WORD)).alias("words")).where("words > 0")
    so_far = Window.partitionBy("row").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("end", F.sum("words").over(so_far)).withColumn("at", F.col("end") - F.col("words"))
    ahead = Window.partitionBy("row").orderBy("at").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("row").orderBy("end").rangeBetween(1 - min_words, 0)

    def window(over, start, last):
        return F.struct(start.alias("line"), last.alias("last"),
                        F.min(F.struct("hash", "line")).over(over).alias("print"),
                        F.xxhash64(F.collect_list("hash").over(over)).alias("body"))

    enough = F.sum("words").over(ahead) >= min_words
    # Without its last line too short, a window back is also one ahead.
    other = F.sum("words").over(back) - F.col("words") >= min_words
    both = lines.select("id", "document", F.array(
        F.when(enough, window(ahead, F.col("line"), F.max("line").over(ahead))),
        F.when(other, window(back, F.min("line").over(back), F.col("line")))).alias("windows"))
    return both.select("id", "document", F.inline(F.filter("windows", lambda w: w.isNotNull())))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``document`` and ``lines``: which of its lines, from 0, are later repeats."""
    windows = written(line_windows(docs, min_words, id_col, text_col), "line-windows")
    place = F.struct("id", "document", "line")
    found = F.struct("id", "document", "print.line")
    shared = (windows.groupBy("print.hash").agg(F.min(found).alias("first"), F.max(found).alias("last"))
              .where("first < last").select("hash"))
    # A written table lets Spark split the join where one line is very common.
    shared = written(shared, "shared-prints")
    candidates = windows.join(shared, F.col("print.hash") == F.col("hash"), "left_semi")
    first = (candidates.groupBy("body").agg(
        F.min(F.struct("id", "document", "line", "last")).alias("first"), F.max(place).alias("latest"))
        .where("struct(first.id, first.document, first.line) < latest"))
    # The same goes for a run with very many repeats.
    first = written(first, "first-runs")
    # A text that repeats itself line by line keeps the first occurrence whole.
    start = F.when(F.col("document") == F.col("first.document"), F.greatest("line", F.col("first.last") + 1)) \
             .otherwise(F.col("line"))
    later = (candidates.join(first, "body").where(place > F.struct("first.id", "first.document", "first.line"))
             .select("document", start.alias("start"), "last").where("start <= last"))
    return later.groupBy("document").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "last")))).alias("lines"))


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the places ``gone``, which are in order: what
    stands between each of them and the next, unless it is blank."""
    parts = F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines))),
                       lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.flatten(F.filter(parts, lambda part: F.exists(part, lambda line: line.rlike(WORD))))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text", count_col: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that repeat an earlier run of lines.

    Lines are what ``\\n`` separates, compared without spaces at their ends.
    A run counts from ``min_words`` words on, and goes as far as the lines are
    equal; blank lines in it are skipped, and go if all around them does.
    Of equal runs the one in the document with the smallest id stays, and in a
    document the first.  Rows equal in id and text are one document, so none of
    them loses lines to another.  All columns stay; ``count_col`` is added
    (and replaces a column of that name).  A text of which nothing is left is
    empty, a null text stays null.
    """
    key, gone = free_name(docs, "key"), free_name(docs, "gone")
    repeats = repeated_lines(docs, min_words, id_col, text_col).select(
        F.col("document").alias(key), F.array_sort("lines").alias(gone))
    joined = docs.withColumn(key, _document(id_col, text_col)).join(repeats, key, "left")
    # As the variable of a lambda, the text is split once and not for each cut.
    left = F.transform(F.array(F.split(text_col, "\n")), lambda lines: F.struct(
        _without(lines, F.col(gone)).alias("lines"), F.size(lines).alias("before")))[0]
    joined = joined.withColumn(gone, F.when(F.col(gone).isNotNull(), left))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(F.col(gone)["lines"], "\n"))
    removed = F.when(F.col(gone).isNull(), 0).otherwise(F.col(gone)["before"] - F.size(F.col(gone)["lines"]))
    return joined.select(*[text.alias(c) if c == text_col else c for c in docs.columns if c != count_col],
                         removed.alias(count_col))
