"""Declared schemas of the input tables and schema-checked readers.

Each raw table is read with a declared schema.  A Parquet file's own footer
schema is checked against the declaration first, so a missing or mistyped
column fails the run instead of silently reading as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_time", T.StringType()),
    T.StructField("purchase_time", T.StringType()),
    T.StructField("purchase_value", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("class", T.IntegerType()),
])

IP_RANGES = T.StructType([
    T.StructField("lower_bound_ip_address", T.LongType()),
    T.StructField("upper_bound_ip_address", T.LongType()),
    T.StructField("country", T.StringType()),
])

#: The 28 anonymised components of a card payment, in stored order.
CARD_COMPONENTS = [f"V{i}" for i in range(1, 29)]
#: Card feature columns in stored order: elapsed seconds, components, amount.
CARD_FEATURES = ["Time"] + CARD_COMPONENTS + ["Amount"]

CARD_TRANSACTIONS = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CARD_FEATURES]
    + [T.StructField("Class", T.IntegerType())]
)

MODEL_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

TREE_NODES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("default_left", T.BooleanType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
    T.StructField("leaf_value", T.DoubleType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("label_column", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("base_margin", T.DoubleType()),
    T.StructField("trained_at", T.TimestampNTZType()),
])

LOGISTIC_TERMS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
])

SCHEMAS = {
    "purchases": PURCHASES,
    "ip_ranges": IP_RANGES,
    "card_transactions": CARD_TRANSACTIONS,
    "model_scores": MODEL_SCORES,
    "tree_nodes": TREE_NODES,
    "model_registry": MODEL_REGISTRY,
    "logistic_terms": LOGISTIC_TERMS,
}

#: The three raw inputs of the preparation run.
RAW_TABLES = ["purchases", "ip_ranges", "card_transactions"]

#: Words that stand for a missing value in CSV exports.
MISSING_WORDS = ("NaN", "nan", "-NaN", "-nan", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
                 "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise unless every declared column is present with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(f"column {field.name} is {by_name[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The footer schema is checked first (a metadata-only read); the returned
    DataFrame projects the declared columns in declared order, so Catalyst
    prunes whatever a query does not use.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, path)
    return stored.select(*[stored[f.name] for f in declared.fields])


def read_csv(spark: SparkSession, path: str, name: str,
             missing: tuple[str, ...] = MISSING_WORDS, line_breaks: bool = True) -> DataFrame:
    """Read a CSV export of one of the tables with its declared column types.

    The file (or each file of the folder) is UTF-8 with a header line; quoted
    text may hold commas, doubled quotes and line breaks.  Empty fields and
    the words in ``missing`` are NULL in every column if they are the whole
    value.  Other text stays as it is.  A missing column, a row of another
    length and a value that its column's type can't hold fail the read.

    Because of line breaks in texts a file is read by one task.  If no field
    holds any, say so with ``line_breaks=False``: large files are then split.
    """
    declared = SCHEMAS[name]
    stored = (spark.read.option("header", True).option("multiLine", line_breaks).option("escape", '"')
              .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
    check_schema(stored.schema, T.StructType([T.StructField(c, T.StringType()) for c in declared.names]), path)

    def typed(field: T.StructField) -> Column:
        text = F.when(~stored[field.name].isin("", *missing), stored[field.name])
        if field.dataType == T.StringType():
            return text.alias(field.name)
        wrong = F.raise_error(F.concat(F.lit(f"{path}: {field.name} can't be "), text))
        return F.when(text.isNotNull(), F.coalesce(text.try_cast(field.dataType), wrong)).alias(field.name)

    return stored.select(*[typed(f) for f in declared.fields])


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once."""
    return [read_table(spark, data_dir, n) for n in names]
