"""Queries for nearest-neighbour search and near-duplicate detection on embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, transform

from epilake.llm.embedding_dedup import group_by_cosine_similarity
from epilake.llm.queries.inputs import embeddings
from epilake.llm.top_k_search import top_inner_products
from epilake.llm.vectors import is_finite

QUANTISATION_STEPS, QUERY_STRIDE = 1024, 100

BEST_INNER_PRODUCTS_SQL = f"""
WITH whole AS (
    SELECT vec_id, [floor({QUANTISATION_STEPS} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector by integer-quantised inner product."""
    finite = embeddings(spark, data_dir).filter(is_finite(col("embedding")))
    quantised = transform(
        "embedding", lambda x: floor(QUANTISATION_STEPS * x.cast("double"))
    )
    vectors = finite.withColumn("embedding", quantised)
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k=10
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.9), cluster and representative flag."""
    return group_by_cosine_similarity(embeddings(spark, data_dir), threshold=0.9)
