"""Queries that score every document, using models trained with one of five folds held out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epilake.llm.columns import fold_id
from epilake.llm.language_model import train_language_model
from epilake.llm.quality import QualityModel, train_classifier
from epilake.llm.queries.inputs import documents, labels

FOLDS, QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 5, 0, 1
QUALITY_CUTOFF = 0.3


def train_standard_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the held-out fold."""
    train_labels = labels(spark, data_dir).filter(fold_id(FOLDS) != QUALITY_FOLD)
    return train_classifier(documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, and whether it meets the cutoff."""
    score = train_standard_classifier(spark, data_dir).score(QUALITY_CUTOFF)
    is_held_out = fold_id(FOLDS) == QUALITY_FOLD
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= QUALITY_CUTOFF).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the language model and a unigram baseline."""
    docs = documents(spark, data_dir)
    is_held_out = fold_id(FOLDS) == LANGUAGE_MODEL_FOLD
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
