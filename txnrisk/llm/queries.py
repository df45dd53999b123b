"""The corpus operators applied to whole tables of a data folder.

Each query takes ``(spark, data_dir)`` and returns one row for each row of its
table unless it says otherwise.  Texts are also given as digests, which are
easier to compare than whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (chat, decontamination, exact_dedup, html_text, language, licenses, line_dedup, mixing,
                         ranked_search, simhash, spelling, substring_dedup, url_filter)
from txnrisk.llm.shared import ascii_lower

#: Sites that are always taken or left out: host, path, verdict.
LISTED_SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Weights that sources get in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
#: Phrases that always count as licensing, with their labels.
LICENSE_PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its URL, and the listed site that decided."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    sites = url_filter.host_rules(spark.createDataFrame(LISTED_SITES, "host string, path string, verdict string"))
    found = url_filter.judge_urls(pages, sites.unionByName(url_filter.word_rules(spark)))
    listed = F.when(F.col("weight") >= url_filter.LISTED, F.col("rule"))
    found = found.withColumnRenamed("url", "judged")
    return pages.join(found, F.col("url").eqNullSafe(F.col("judged"))).select(
        "page_id", "host", "path", listed.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return exact_dedup.exact_groups(docs.withColumn("text_sha256", digest), keep=("text_sha256",))


def weigh_sources(sources: list) -> dict:
    """Weights for sources in the order of their names, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source takes of each document."""
    return mixing.mix(_table(spark, data_dir, "documents"), weigh_sources).drop("source")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as training text, with digests of what is read back from it."""
    chats = chat.format_chats(chat.conversations_as_records(conversations))
    turns = chat.read_turns(F.col("formatted"))
    loss = chat.loss_text(F.col("formatted"), F.col("loss"))
    chats = chats.select("conv_id", "formatted", turns.alias("turns"), loss.alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.predict_language(language.train(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item it holds a passage of."""
    leaks = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names a license or reserves rights.

    The score is the share of its words that belong to such places.
    """
    base = tuple((f"={label}", phrase) for label, phrase in LICENSE_PHRASES)
    templates = base + licenses.TEMPLATES + licenses.whole_texts()
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"), templates)
    places = F.filter("places", lambda p: p["label"].startswith("="))

    def names(of: Column) -> Column:
        plain = F.transform(of, lambda p: F.regexp_replace(p["label"], "^=", ""))
        return F.array_join(F.array_sort(F.array_distinct(plain)), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["start"])).alias("last_word"),
        names(places).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings that stand elsewhere too."""
    found = substring_dedup.drop_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def group_spellings(words: DataFrame) -> DataFrame:
    """The common form of each word of five letters or more that is used at
    least three times, from a row for each use."""
    return spelling.group_variants(spelling.count_words(words))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    found = ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
