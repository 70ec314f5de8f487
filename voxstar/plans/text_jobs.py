"""Named jobs over review text: tokens, split, vocabulary, TF-IDF, classifier and metrics.

The named jobs that need checkable training rows use the fixed split (ReviewID
divisible by five is a test row); :func:`review_train_test_split` is the seeded split
the pipeline uses by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classifier, metrics, text_features
from ..session import work_root
from ..sources.csv_files import write_csv
from ..sources.tables import read_table, stored
from .landing_jobs import raw_feedback_load


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_dim rows with their processed_text."""
    reviews = read_table(spark, tables_dir, "review_dim")
    return text_features.with_processed_text(reviews.where("ReviewID is not null"), read_table(spark, tables_dir, "stop_words"),
                                             read_table(spark, tables_dir, "lemma_forms"))


def fixed_split(docs: DataFrame) -> DataFrame:
    """Add is_test: reviews whose ReviewID is divisible by five."""
    return docs.withColumn("is_test", F.coalesce(F.pmod("ReviewID", F.lit(5)) == 0, F.lit(False)))


def _stored_reviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the reviews with processed_text and is_test, for several steps that read them.

    They are stored once in the shared checkpoint folder instead of being tokenised again by every step."""
    return stored(fixed_split(documents(spark, tables_dir)).select(*columns, "processed_text", "is_test"), "tokenised-reviews")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """processed_text per review: word tokens, no stop words, nouns lemmatised."""
    reviews = read_table(spark, tables_dir, "review_dim")
    return text_features.review_tokens(reviews, read_table(spark, tables_dir, "stop_words"),
                                       read_table(spark, tables_dir, "lemma_forms"))


def review_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hash split of reviews into about 80% training and 20% test rows."""
    return text_features.seeded_split(read_table(spark, tables_dir, "review_dim"))


def review_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5,000 most frequent training terms with counts and smoothed idf."""
    docs = fixed_split(documents(spark, tables_dir)).where(~F.col("is_test"))
    return text_features.fit_vocabulary(docs)


def review_tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every review, in long form."""
    docs = _stored_reviews(spark, tables_dir, "ReviewID")
    vocabulary = stored(text_features.fit_vocabulary(docs.where(~F.col("is_test"))), "vocabulary")
    return text_features.tfidf_long(docs, vocabulary)


def _trained(spark: SparkSession, tables_dir: str):
    docs = _stored_reviews(spark, tables_dir, "ReviewID", "Sentiment")
    model = classifier.fit_sentiment_model(docs.where(~F.col("is_test")))
    return docs, model


def _pairs(model: classifier.SentimentModel, docs: DataFrame) -> DataFrame:
    scored = model.predict(docs.where(F.col("is_test") & F.col("Sentiment").isNotNull()))
    return scored.select(F.col("Sentiment").alias("truth"), F.col("Predicted_Sentiment").alias("predicted"))


def train_and_export(docs: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Train on the rows of ``docs`` that are not ``is_test``, predict all, and write the outcome.

    Under ``root``: ``predicted_sentiments`` with the five prediction columns, and the test rows'
    ``confusion_matrix`` and ``classification_report``, all as CSV. Returns the predictions and
    how many were written.
    """
    model = classifier.fit_sentiment_model(docs.where(~F.col("is_test")))
    predicted = classifier.predictions(model, docs)
    written = write_csv(predicted, f"{root}/predicted_sentiments")
    matrix = metrics.confusion_matrix(_pairs(model, docs))
    write_csv(matrix, f"{root}/confusion_matrix")
    write_csv(metrics.classification_report(matrix), f"{root}/classification_report")
    return predicted, written


def sentiment_classifier(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Predicted sentiment, as label and number, for every review; also written to ``root``
    with the test-set report (by default a fresh folder on the checkpoint storage)."""
    docs = _stored_reviews(spark, tables_dir, "ReviewID", "ReviewText", "Sentiment")
    return train_and_export(docs, root or work_root(spark, "sentiment"))[0]


def score_reviews(model_path: str, reviews: DataFrame, stop_words: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Predict the sentiment of new reviews with a saved model: FeedbackID, ReviewID, Sentiment and the prediction.

    Reviews without text are left out. Neither vocabulary nor model learns from them.
    """
    docs = text_features.with_processed_text(reviews.where("ReviewText is not null and FeedbackID is not null"), stop_words, lemma_forms)
    return classifier.with_prediction(classifier.load_model(model_path), docs).select(
        "FeedbackID", "ReviewID", "Sentiment", "Predicted_Sentiment", "Predicted_Sentiment_Numeric")


def landed_review_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted sentiment of all landed reviews, also of those whose own label is missing or invalid.

    Uses the model saved at ``model_path``; without one, a model is fitted to the stored reviews and saved first.
    """
    if model_path is None:
        model_path = work_root(spark, "sentiment-model")
        classifier.save_model(_trained(spark, tables_dir)[1], model_path)
    landed = raw_feedback_load(spark, tables_dir, ["FeedbackID", "ReviewID", "ReviewText", "Sentiment"])
    return score_reviews(model_path, landed, read_table(spark, tables_dir, "stop_words"), read_table(spark, tables_dir, "lemma_forms"))


def suspect_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose text contradicts their stored label, as models that never saw them judge."""
    return classifier.contradicted_labels(_stored_reviews(spark, tables_dir, "ReviewID", "Sentiment"))


def comment_noun_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the review comments with its dictionary form and how often it occurs."""
    return text_features.noun_lemmas(F.col("CommentText"), *[read_table(spark, tables_dir, name) for name in (
        "review_comments", "stop_words", "lemma_forms", "noun_lexicon")])


def _test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, model = _trained(spark, tables_dir)
    return _pairs(model, docs)


def sentiment_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set precision, recall, F1 and support per label, with accuracy and averages."""
    return metrics.classification_report(metrics.confusion_matrix(_test_pairs(spark, tables_dir)))


def sentiment_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set confusion matrix, every label pair."""
    return metrics.confusion_matrix(_test_pairs(spark, tables_dir))


def _rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rating_rule_pairs(read_table(spark, tables_dir, "review_dim"),
                                     read_table(spark, tables_dir, "feedback_fact"))


def rating_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of stored labels against the rating-based stand-in prediction."""
    return metrics.classification_report(metrics.confusion_matrix(_rating_pairs(spark, tables_dir)))


def rating_rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of stored labels against the rating-based stand-in prediction."""
    return metrics.confusion_matrix(_rating_pairs(spark, tables_dir))


def top_terms_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent review terms per sentiment label."""
    return text_features.term_frequencies(documents(spark, tables_dir), "Sentiment", top=20)


def approx_top_review_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate top-k review terms from one pass of mergeable heavy-hitter summaries."""
    from ..functions.text import terms
    from ..operators import sketches

    docs = review_tokens(spark, tables_dir)
    exploded = docs.select(F.explode(terms(F.col("processed_text"))).alias("term"))
    return sketches.heavy_hitters(exploded, k=k)
