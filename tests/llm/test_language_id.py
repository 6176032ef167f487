from pyspark.sql import functions as F

from donorlens.llm import language_id, queries


def test_held_out_accuracy(spark, sf01):
    predicted = queries.document_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = predicted.where("held_out").join(truth.dropna(), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert predicted.where("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_odd_texts(odd_documents):
    model = language_id.train(odd_documents)
    rows = language_id.identify(odd_documents.withColumnRenamed("source", "score"), model).collect()
    letters = {r["doc_id"] for r in rows if r["text"] and any(map(str.isalpha, r["text"]))}
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "en"} == letters
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in rows if r["doc_id"] not in letters)


def test_without_training_rows_everything_is_undetermined(odd_documents):
    model = language_id.train(odd_documents.limit(0))
    assert model.languages == []
    assert {r["lang_pred"] for r in language_id.identify(odd_documents, model).collect()} == {"und"}


def test_masks_hold_more_than_64_languages(spark):
    """Made-up languages, each with words of its own."""
    words = [chr(97 + i // 9) * 3 + chr(97 + i % 9) * 3 for i in range(70)]
    rows = [(i, " ".join([w] * 20), f"l{i:02}") for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(df, language_id.train(df)).collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
