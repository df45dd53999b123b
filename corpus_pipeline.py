"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it leaves of the
documents.  ``run`` writes each stage's result as a table and reads it back, so
a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, language, line_dedup, mixing, simhash
from txnrisk.llm.queries import weigh_sources
from txnrisk.llm.shared import free_name, numbered, written

#: Probability from which on a document's language counts as known.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; fills in missing labels."""
    found = free_name(docs, "found")
    known = docs.withColumn(found, language.predict_language(language.train(docs), F.col("text"))).where(
        (F.col(found)["lang"] != language.UNKNOWN) & (F.col(found)["score"] >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has, if anything is left of them."""
    removed = free_name(docs, "removed")
    left = line_dedup.drop_repeated_lines(docs, count_col=removed).where(
        (F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id.

    Rows are told apart by a number, as ids can be missing or stand on several.
    """
    number, key = free_name(docs, "number"), free_name(docs, "key")
    rows = numbered(docs, number)
    # Rows without an id come last.
    keys = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(number).alias("number"))
    groups = simhash.near_duplicates(rows.withColumn(key, keys), shingle=3, max_bits=2, id_col=key)
    others = groups.where("id.number != component_id.number").select(F.col("id.number").alias(number))
    return rows.join(written(others, "near-copies"), number, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words and texts it takes of each.

    ``taken`` counts repeats: a document of 100 words with 150 taken is read
    once as a whole and once up to its 50th word.  ``mixed`` has these texts.
    """
    return mixing.mix_documents(docs, weigh_sources)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
