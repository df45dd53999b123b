"""Scoring purchases with the saved logistic model, and how well the rule
flags do beside the saved boosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import PURCHASE_COLUMNS
from txnrisk.plans.inputs import engineered, raw
from txnrisk.plans.pipeline import score_and_flag_purchases
from txnrisk.plans.purchases import (CATEGORICAL_FEATURES, ENGINEERED_SQL_CTE, NUMERIC_FEATURES,
                                     country_risk)

LOGISTIC_MODEL = "logistic_ecommerce"


def score_purchases_logistic(spark: SparkSession, data_dir: str, model: str = LOGISTIC_MODEL) -> DataFrame:
    """Clean purchases scored with the saved terms of a logistic model.

    Means, deviations and categories are those saved with the model.  A missing
    number and a category without a saved term add nothing to the margin.
    """
    # A model has one term for each feature or category, which fits in the plan.
    terms = {t["feature"]: t for t in raw(spark, data_dir, "logistic_terms").where(F.col("model") == model).collect()}
    margin = F.lit(terms["intercept"]["coefficient"] if "intercept" in terms else 0.0)
    for name in NUMERIC_FEATURES:
        term = terms.get(name)
        if term and term["deviation"]:
            scaled = (F.col(name) - F.lit(term["mean"])) / F.lit(term["deviation"])
            margin += F.coalesce(F.lit(term["coefficient"]) * scaled, F.lit(0.0))
    for name in CATEGORICAL_FEATURES:
        saved = [F.lit(x) for f, t in terms.items() if f.startswith(f"{name}=") for x in (f, t["coefficient"])]
        if saved:
            value = F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit("NULL")))
            margin += F.coalesce(F.try_element_at(F.create_map(*saved), value), F.lit(0.0))
    probability = 1 / (1 + F.exp(-F.col("margin")))
    return (engineered(spark, data_dir).select(*PURCHASE_COLUMNS, "country", margin.alias("margin"))
            .withColumn("probability", probability)
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


SCORE_PURCHASES_LOGISTIC_SQL = "WITH " + ENGINEERED_SQL_CTE + f""",
t AS (SELECT * FROM logistic_terms WHERE model = '{LOGISTIC_MODEL}'),
m AS (SELECT feats.*, (SELECT coefficient FROM t WHERE feature = 'intercept')""" + "".join(f"""
  + COALESCE((SELECT CASE WHEN deviation <> 0 THEN coefficient * ({c}::DOUBLE - mean) / deviation END
              FROM t WHERE feature = '{c}'), 0)""" for c in NUMERIC_FEATURES) + "".join(f"""
  + COALESCE((SELECT max(coefficient) FROM t WHERE feature = '{c}=' || COALESCE(feats.{c}, 'NULL')), 0)"""
                                                                               for c in CATEGORICAL_FEATURES) + f"""
  AS margin FROM feats)
SELECT {', '.join(PURCHASE_COLUMNS)}, country, margin, 1 / (1 + exp(-margin)) AS probability,
       CAST(1 / (1 + exp(-margin)) > 0.5 AS INTEGER) AS prediction
FROM m"""


def evaluate_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each rule flags, the frauds it catches and the legitimate purchases
    it disturbs, beside all rules together and the saved boosted model."""
    scored = score_and_flag_purchases(spark, data_dir)
    risky = country_risk(scored).where("risky").select("country", F.lit(True).alias("risky"))
    # One row for each risky country.
    rows = scored.join(F.broadcast(risky), "country", "left")
    rules = {"quick_purchase": F.coalesce("quick_purchase", F.lit(False)), "device_velocity": F.col("device_flagged"),
             "risky_country": F.coalesce("risky", F.lit(False))}
    rules["any_rule"] = rules["quick_purchase"] | rules["device_velocity"] | rules["risky_country"]
    rules["saved_model"] = F.col("prediction") == 1
    fraud, clean = F.col("class") == 1, F.col("class") == 0
    totals = rows.agg(
        F.count_if(fraud).alias("frauds"), F.count_if(clean).alias("legitimate"),
        F.array(*[F.struct(F.lit(name).alias("rule"), F.count_if(flag).alias("flagged"),
                           F.count_if(flag & fraud).alias("frauds_caught"), F.count_if(flag & clean).alias("disturbed"))
                  for name, flag in rules.items()]).alias("rules"))
    return totals.select("frauds", "legitimate", F.inline("rules")).select(
        "rule", "flagged", "frauds_caught", F.try_divide("frauds_caught", "flagged").alias("precision"),
        F.try_divide("frauds_caught", "frauds").alias("recall"),
        F.try_divide("disturbed", "legitimate").alias("legitimate_share"))
