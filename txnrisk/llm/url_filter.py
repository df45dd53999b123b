"""Judging URLs by pattern rules.

Each rule names the literal tokens that every URL it fits must hold.  The
rule is indexed under the one of them that the fewest URLs hold, so a URL's
tokens fetch only a few candidate rules, and regular expressions run on those
alone.

A table of rules has the columns

* ``rule``: the text that names the rule,
* ``verdict``: what it says about a URL that it fits,
* ``pattern``: a regular expression that is searched in host and path,
* ``tokens``: runs of letters and digits that stand in every such URL,
* ``weight``: of several rules that fit, the heaviest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shared import ascii_lower, broadcast_up_to

#: Weight that rules for a host and path have above any general pattern.
LISTED = 1_000_000
#: Rule tables of at most this many rows are sent to every task.
BROADCAST_RULES = 200_000
#: Words that mark sites whose text is of no use for training.
UNWANTED_WORDS = ("casino", "malware", "phishing", "poker", "porn", "spam", "viagra", "warez", "xxx")

_TOKEN = "[a-z0-9]+"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, with
    A-Z in lower case; empty for null or a URL without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def host_rules(rules: DataFrame) -> DataFrame:
    """Pattern rules from the columns ``host``, ``path`` and ``verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest rule decides.  Null counts as empty.
    """
    at, start = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
    # A token at the end of the path may go on in the URL, so it isn't used.
    whole = F.regexp_extract_all(F.lower(start), F.lit(f"{_TOKEN}(?=[^a-z0-9])"), 0)
    return rules.select(
        F.concat(at, start).alias("rule"), "verdict",
        F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(at), F.when(start == "", "(?:/|$)").otherwise(_quoted(start)))
        .alias("pattern"),
        F.concat(F.regexp_extract_all(F.lower(at), F.lit(_TOKEN), 0), whole).alias("tokens"),
        (F.lit(LISTED) + F.length(at) + F.length(start)).cast("long").alias("weight"))


def word_rules(spark: SparkSession, words: tuple[str, ...] = UNWANTED_WORDS,
               verdict: str = "block") -> DataFrame:
    """Pattern rules that fit URLs with one of ``words`` between other signs."""
    rows = [(f"*{w}*", verdict, f"(?i)(?<![a-z0-9]){w}(?![a-z0-9])", [w], 0) for w in words]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>, weight long")


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Pattern rules from text files at ``path``, one to a line.

    ``block example.com/en/`` is a rule for a host and path, as in
    ``host_rules``, and ``block *casino*`` one for a word, as in ``word_rules``;
    ``allow`` works alike.  Blank lines and those that start with ``#`` are
    left out, and any other line is an error.
    """
    line, rule = F.col("value"), r"^\s*(allow|block)\s+(\S+)\s*$"
    checked = F.when(line.rlike(rule), F.regexp_extract(line, rule, 1)).otherwise(
        F.raise_error(F.concat(F.lit("not a rule: "), line)))
    rules = spark.read.text(path).where(~line.rlike(r"^\s*(#|$)")).select(
        checked.alias("verdict"), F.regexp_extract(line, rule, 2).alias("target"))
    is_word = F.col("target").rlike(r"^\*[A-Za-z0-9]+\*$")
    sites = rules.where(~is_word).select(
        "verdict", ascii_lower(F.regexp_extract("target", "^[^/]*", 0)).alias("host"),
        F.regexp_extract("target", "^[^/]*(.*)$", 1).alias("path"))
    word = F.lower(F.translate("target", "*", ""))
    words = rules.where(is_word).select(
        F.concat(F.lit("*"), word, F.lit("*")).alias("rule"), "verdict",
        F.concat(F.lit("(?i)(?<![a-z0-9])"), word, F.lit("(?![a-z0-9])")).alias("pattern"),
        F.array(word).alias("tokens"), F.lit(0).cast("long").alias("weight"))
    return host_rules(sites).unionByName(words)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """One row for each distinct URL: ``url``, ``host``, ``path``, and
    ``rule``, ``verdict`` and ``weight`` of the heaviest rule that fits.

    Where none fits, rule and weight are null and the verdict is ``default``.
    A null URL is one of the URLs; no rule fits it unless it fits empty text.
    Equally heavy rules are ordered by their text.  A rule without tokens is
    tried on every URL.  Other columns of ``pages`` are not read.
    """
    urls = pages.select(F.col(url).alias("url")).distinct()
    urls = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    tokens = urls.select("url", address.alias("address"), F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.regexp_extract_all(F.lower(address), F.lit(_TOKEN), 0)))).alias("token"))

    named = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens"))
                                                .otherwise(F.array(F.lit("")))))
    wanted = broadcast_up_to(named.select("token").distinct(), BROADCAST_RULES)
    common = tokens.join(wanted, "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    index = (named.join(common, "token", "left")
             .groupBy("rule", "verdict", "pattern", "weight")
             .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))

    fits = (tokens.join(broadcast_up_to(index, BROADCAST_RULES), "token")
            .where(F.expr("address rlike pattern")))
    best = fits.groupBy(F.col("url").alias("of")).agg(F.max(F.struct("weight", "rule", "verdict")).alias("best"))
    return (urls.join(best, F.col("url").eqNullSafe(F.col("of")), "left")
            .select("url", "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"), "best.weight"))
