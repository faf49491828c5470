"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, whatever their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epilake.llm.jaccard_join import drop_near_duplicates
from epilake.llm.line_dedup import drop_repeated_lines
from epilake.llm.queries.inputs import documents
from epilake.llm.queries.layout import plan_standard_mix
from epilake.llm.queries.scores import train_standard_classifier
from epilake.llm.queries.tokens import encode_and_verify
from epilake.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``.

    Predictions depend only on the full text, so nulls in other columns have no effect and duplicate
    rows get the same result. Null text is treated as an empty string.
    """
    return train_standard_classifier(spark, sf_dir).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and update ``n_chars``.

    Each such line is kept only in the last document. No rows are dropped, even if all their lines
    are removed. Null text stays null, and duplicate rows count as one document.
    """
    deduplicated_df = drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near or exact duplicates.

    Null ids sort last, and identical rows are reduced to one. Rows without words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source reaches its target share of words.

    Null is treated as its own source. Rows without words are dropped, and duplicate rows are
    sampled identically.
    """
    return plan_standard_mix(docs).mix(docs, whole_documents=True)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, as SentencePiece ids. Null or empty text has none."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
