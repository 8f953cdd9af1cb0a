"""A sentiment classifier trained on star ratings, for languages where a lexicon performs poorly."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.sentiment import rating_label
from reviewpulse.functions.terms import bind_once
from reviewpulse.functions.text import tokens, word_pairs
from reviewpulse.schemas import LABELS
from reviewpulse.session import shuffle_partitions


def train(
    reviews: DataFrame, path: str, num_features: int = 2**16, smoothing: float = 0.2
) -> None:
    """Fit naive Bayes on unigrams and bigrams in one pass, and save it to a new ``path``.

    Feature hashing keeps the model size independent of the vocabulary. Class weights balance the
    three labels; otherwise, always predicting positive would be hard to beat.
    """
    spark = reviews.sparkSession
    labels = F.lit(list(LABELS))
    # Add one empty example per label so the model has all three classes even if the data lacks one.
    placeholders = spark.range(1, numPartitions=1).select(
        F.explode(labels).alias("true_label")
    )
    # Each task emits a full set of feature counts, so coalesce large scans into fewer tasks.
    labelled = reviews.select("review_text", _true_label()).coalesce(
        shuffle_partitions(spark)
    )
    examples = labelled.unionByName(placeholders, allowMissingColumns=True)
    class_counts = dict(examples.groupBy("true_label").count().collect())
    class_weights = F.lit(
        [
            sum(class_counts.values()) / len(LABELS) / class_counts[label]
            for label in LABELS
        ]
    )
    label_index = (F.array_position(labels, F.col("true_label")) - 1).cast("int")
    encoded = examples.select(
        _extract_ngrams(),
        label_index.alias("label"),
        class_weights[label_index].alias("weight"),
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="present", numFeatures=num_features, binary=True
    )
    # L2-normalise so that correlated terms in long texts are not counted as independent evidence.
    normalizer = Normalizer(inputCol="present", outputCol="features")
    naive_bayes = NaiveBayes(weightCol="weight", smoothing=smoothing)
    Pipeline(stages=[hashing_tf, normalizer, naive_bayes]).fit(encoded).save(path)


def predict(reviews: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted_label`` for ``review_text``, and its ``confidence``."""
    scored = PipelineModel.load(path).transform(reviews.select("*", _extract_ngrams()))
    return scored.select(
        *reviews.columns,
        F.get(F.lit(list(LABELS)), F.col("prediction").cast("int")).alias(
            "predicted_label"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def with_true_label(reviews: DataFrame) -> DataFrame:
    """Add ``true_label``, the ground-truth label derived from the rating."""
    return reviews.select("*", _true_label())


def recall_per_label(predictions: DataFrame) -> DataFrame:
    """Return the review count and recall for each ``true_label``."""
    is_correct = (F.col("predicted_label") == F.col("true_label")).cast("int")
    return predictions.groupBy("true_label").agg(
        F.count("*").alias("n_reviews"), F.avg(is_correct).alias("recall")
    )


def _true_label() -> Column:
    return rating_label(F.col("rating")).alias("true_label")


def _extract_ngrams() -> Column:
    ngrams = bind_once(
        tokens("review_text"), lambda words: F.concat(words, word_pairs(words))
    )
    return ngrams.alias("grams")
