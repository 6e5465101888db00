"""Classify the cause of an issue from the text of its review note."""

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    regexp_extract_all,
)

from tieout.functions.text import ascii_lower, string_array_literal
from tieout.sources.tables import Data, open_tables

_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.3
# For calibration, predictions are binned by uncertainty (1 - probability): below 1/4, 1/16, etc.
_UNCERTAINTY_LEVELS = 8


def note_cause_classifier(
    spark: SparkSession,
    data: Data,
    from_month: dt.date = dt.date(2024, 7, 1),
    max_causes: int = 200,
) -> DataFrame:
    """Predict the cause for each note from `from_month` onward, training on earlier labelled notes.

    Uses naive Bayes over unigrams and bigrams, which trains in one pass and is deterministic. Its
    probabilities are overconfident, so `confidence` is calibrated to the training accuracy in the
    same uncertainty bin. To bound the model size, training uses only the `max_causes` most frequent
    labels; every note still gets a prediction.
    """
    notes = _with_features(open_tables(spark, data)["review_notes"])
    is_new = col("bill_month") >= from_month
    labelled = notes.filter(~is_new & col("cause").isNotNull())
    new_notes = notes.filter(is_new)
    cause_counts = labelled.groupBy("cause").count().orderBy(desc("count"), "cause")
    causes = sorted(row.cause for row in cause_counts.take(max_causes))
    if not causes:
        null_predictions = (
            "string(NULL) AS predicted_cause",
            "double(NULL) AS confidence",
        )
        return new_notes.selectExpr("note_id", "cause", *null_predictions)

    label = array_position(string_array_literal(causes), col("cause")) - 1
    train_df = labelled.withColumn("label", label).filter("label >= 0")
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)

    def predict(df: DataFrame) -> DataFrame:
        return (
            model.transform(df)
            .withColumn(
                "predicted_cause",
                string_array_literal(causes)[col("prediction").cast("int")],
            )
            .withColumn("claimed", array_max(vector_to_array("probability")))
            .withColumn(
                "doubt",
                expr(f"least(floor(-log(4, 1 - claimed)), {_UNCERTAINTY_LEVELS})"),
            )
        )

    calibration = (
        predict(labelled)
        .groupBy("doubt")
        .agg(
            expr("count_if(predicted_cause = cause) AS hits"), expr("count(*) AS tries")
        )
    )
    confidence = "(coalesce(hits, 0) + least(claimed, 1)) / (coalesce(tries, 0) + 1) AS confidence"
    # Small enough to broadcast: one row per uncertainty bin.
    predictions = predict(new_notes).join(broadcast(calibration), "doubt", "left")
    return predictions.selectExpr("note_id", "cause", "predicted_cause", confidence)


def _with_features(notes: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, binary so pasted threads do not dominate a note."""
    text = ascii_lower(coalesce("note_text", lit("")))
    tokenized = notes.withColumn("words", regexp_extract_all(text, lit(r"\p{L}+"), 0))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
