import random

from pyspark.sql import functions as F

from txnrisk.llm.language import predict_language, train

VOWELS = {"aa": "aei", "oo": "uoy"}


def sentence(rng, lang):
    """Made-up words of two made-up languages, told apart by their vowels."""
    return " ".join("".join(rng.choice("bdklmnrst") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 4)))
                    for _ in range(rng.randint(4, 40)))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    labelled = [(sentence(rng, lang), lang, "clash") for lang in VOWELS for _ in range(150)]
    labelled += [(None, "aa", None), ("12 ...", "oo", ""), ("kaka", None, "")]
    model = train(spark.createDataFrame(labelled, "text string, lang string, score string"), rows=100)
    assert model.languages == ["aa", "oo"]

    fresh = [(sentence(rng, lang), lang) for lang in VOWELS for _ in range(100)]
    docs = spark.createDataFrame(fresh, "text string, lang string").withColumn(
        "found", predict_language(model, F.col("text")))
    assert docs.where("found.lang = lang").count() >= 195

    odd = [(None,), ("",), ("12 ²½ !?",), ("KAKE " * 200_000,), ("жук",)]
    found = [r["found"] for r in spark.createDataFrame(odd, "text string").withColumn(
        "found", predict_language(model, F.col("text"))).collect()]
    assert [f["lang"] for f in found[:4]] == ["und", "und", "und", "aa"]
    assert [f["score"] for f in found[:3]] == [0, 0, 0] and all(0 <= f["score"] <= 1 for f in found)


def test_without_labels_nothing_is_known(spark):
    model = train(spark.createDataFrame([("some text", None)], "text string, lang string"))
    row = spark.createDataFrame([("some text",)], "text string").select(
        predict_language(model, F.col("text")).alias("found")).first()
    assert tuple(row["found"]) == ("und", 0.0)


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(2)
    few = [sentence(rng, "aa") for _ in range(5)]
    rows = [(t, "aa") for t in few * 2000] + [(sentence(rng, "oo"), "oo") for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = train(docs, rows=20)
    assert model.languages == ["aa", "oo"]
    once = train(docs.distinct(), rows=20)
    assert model.entries == once.entries and (model.table == once.table).all()
