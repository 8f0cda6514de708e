"""Review text to labeled TF-IDF vectors, and reproducible hash splits.

Tokenizing, hashing and weighting are native expressions or ``pyspark.ml``
stages, so they run inside whole-stage code generation on the executors.
Fitting IDF is one distributed aggregate of document frequencies (a vector
of ``num_features`` counts, independent of the data size).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import clean_text, tokens

NUM_FEATURES = 100


def review_tokens(rest_reviews: DataFrame) -> DataFrame:
    """Cleaned text and its non-empty, non-stop-word tokens per review."""
    return rest_reviews.select("business_id", "user_id",
                               clean_text(F.col("text")).alias("clean_text"),
                               tokens(F.col("text")).alias("tokens"))


def feature_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    """Term counts in MurmurHash3 buckets (seed 42), weighted by ln((N+1)/(df+1))."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="vec")])


def featurize(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted feature pipeline; ``vec`` is the vector, ``features`` an array."""
    return model.transform(df).drop("tf").withColumn("features", vector_to_array("vec"))


def hash_split(key: list[str], weights: list[float], names: list[str], seed: int) -> Column:
    """Assign each row to one named split from a hash of its key and the seed.

    The assignment depends only on the key values and the seed, so it is the
    same whatever the partitioning or the order of the rows.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1 << 30)) / float(1 << 30)
    bounds, acc = [], 0.0
    for weight in weights[:-1]:
        acc += weight / total
        bounds.append(acc)
    out = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        out = F.when(u < bound, F.lit(name)).otherwise(out)
    return out


def libsvm_line(label: Column, features: Column) -> Column:
    """``label`` then ` j:value` for each nonzero feature, indices from 1."""
    indexed = F.transform(features, lambda v, i: F.struct((i + 1).alias("j"), v.alias("v")))
    nonzero = F.filter(indexed, lambda s: s["v"] != 0.0)
    pairs = F.transform(nonzero, lambda s: F.concat(s["j"].cast("string"), F.lit(":"),
                                                     s["v"].cast("string")))
    body = F.array_join(pairs, " ")
    return F.when(F.size(nonzero) == 0, label.cast("string")).otherwise(
        F.concat(label.cast("string"), F.lit(" "), body))
