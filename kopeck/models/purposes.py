"""Supervised classification of payment purposes, as an alternative to hand-maintained match patterns."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.functions.text import distinct_words
from kopeck.models.outcome import ModelResult


def classify_purposes(
    labels: DataFrame,
    operations: DataFrame,
    holdout_start: date,
    num_features: int = 2**15,
) -> ModelResult:
    """Return ``op_count`` and the predicted ``category`` for each distinct purpose in ``operations`` and ``labels``.

    Uses naive Bayes on words hashed into ``num_features`` features, so the model trains in one pass, tolerates some
    label noise and does not grow with the vocabulary. Labels dated before ``holdout_start`` are used for training,
    and later ones for computing ``accuracy``. If there is no training data, categories are null.
    """
    labelled = labels.dropna(subset="category").withColumnRenamed("category", "given")
    classifier = _Classifier(
        labelled.where(F.col("review_date") < holdout_start), num_features
    )

    holdout_predictions = classifier.predict(
        labelled.where(F.col("review_date") >= holdout_start)
    )
    is_correct = (F.col("category") == F.col("given")).cast("int")
    metrics = holdout_predictions.agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    ).first()

    purposes = (
        operations.select("comment_text", F.lit(1).alias("op_count"))
        .union(labels.select("comment_text", F.lit(0)))
        .dropna(subset="comment_text")
        .groupBy("comment_text")
        .agg(F.sum("op_count").alias("op_count"))
    )
    return ModelResult(classifier.predict(purposes), metrics.asDict())


class _Classifier:
    def __init__(self, train_df: DataFrame, num_features: int) -> None:
        self._hashing = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        indexer = StringIndexer(
            inputCol="given", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        self._categories = list(indexer.labelsArray[0])
        if self._categories:
            self._model = NaiveBayes(smoothing=0.01).fit(
                self._with_features(indexer.transform(train_df))
            )
            self._model.setRawPredictionCol("").setProbabilityCol("")

    def predict(self, purposes: DataFrame) -> DataFrame:
        if not self._categories:
            return purposes.withColumn("category", F.lit(None).cast("string"))
        category = F.lit(self._categories)[F.col("prediction").cast("int")].alias(
            "category"
        )
        return self._model.transform(self._with_features(purposes)).select(
            *purposes.columns, category
        )

    def _with_features(self, purposes: DataFrame) -> DataFrame:
        return self._hashing.transform(
            purposes.withColumn("words", distinct_words(F.col("comment_text")))
        )
