"""Multinomial Naive Bayes star classifier that predicts labels, not positions.

``pyspark.ml``'s Naive Bayes numbers classes 0..C-1. The model here fits on
the positions of the labels present in training (sorted ascending) and maps
predictions back through that label set, which is saved beside the fitted
model. Training aggregates per-class feature sums in one distributed pass;
the label set is the only thing collected, and its size is the number of
star classes.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMOOTHING = 100.0


class RatingModel:
    def __init__(self, nb: NaiveBayesModel, labels: list[float]):
        self.nb, self.labels = nb, [float(x) for x in labels]

    def _label_array(self):
        return F.array(*[F.lit(x) for x in self.labels])

    def predict(self, df: DataFrame, features_col: str = "vec") -> DataFrame:
        """Add ``prediction``: the argmax label, ties going to the smaller label."""
        model = self.nb.copy().setFeaturesCol(features_col).setPredictionCol("_position") \
            .setRawPredictionCol("_raw").setProbabilityCol("_prob")
        scored = model.transform(df)
        label = F.element_at(self._label_array(), F.col("_position").cast("int") + 1)
        return scored.withColumn("prediction", label).drop("_position", "_raw", "_prob")

    def save(self, path: str) -> None:
        self.nb.write().overwrite().save(f"{path}/naive_bayes")
        spark = SparkSession.getActiveSession()
        (spark.createDataFrame([(json.dumps(self.labels),)], "labels string")
         .coalesce(1).write.mode("overwrite").text(f"{path}/labels"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> RatingModel:
        nb = NaiveBayesModel.load(f"{path}/naive_bayes")
        labels = json.loads(spark.read.text(f"{path}/labels").first()[0])
        return RatingModel(nb, labels)


def fit_rating_model(train: DataFrame, smoothing: float = SMOOTHING,
                     features_col: str = "vec") -> RatingModel:
    """Fit on ``label``/``features_col`` rows; classes are the labels present."""
    labels = sorted(r[0] for r in train.select("label").distinct().collect())
    positions = F.array_position(F.array(*[F.lit(float(x)) for x in labels]), F.col("label")) - 1
    indexed = train.withColumn("_class", positions.cast("double"))
    nb = NaiveBayes(featuresCol=features_col, labelCol="_class", smoothing=smoothing,
                    modelType="multinomial").fit(indexed)
    return RatingModel(nb, labels)


def accuracy_report(scored: DataFrame, majority_label: float) -> DataFrame:
    """Rows, accuracy and majority share per split of scored rows."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("majority_share"))
