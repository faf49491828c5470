"""Exact top-k maximum inner product search with upper-bound pruning.

Candidates are scanned by descending norm, so a query can stop once the product of the norms falls
below its k-th best score. Rotating onto the candidates' singular vectors concentrates each inner
product in the leading coordinates; by Cauchy-Schwarz the rest adds at most the product of the two
residual norms. Only pairs that pass both bounds are scored exactly (Teflioudi, Gemulla and
Mykytiuk, "LEMP", 2015; Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017).

A seed block of high-norm candidates gives each query an initial score threshold. The query is then
replicated only to the norm tiers that could reach that threshold, where query blocks are joined
with candidate blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from epilake.functions.literals import nested_literal
from epilake.llm.batches import concatenated_ranges, lengths_to_offsets, slice_batches
from epilake.llm.joins import BLOCK_COLUMNS, build_join_tiles
from epilake.llm.sampling import hash_sample
from epilake.llm.vectors import as_matrix, is_finite
from epilake.runtime import materialize

# Fraction of the candidates' energy (squared singular values) covered by the leading coordinates.
_HEAD_ENERGY = 0.85
# Relative tolerance for widening the bounds, well above floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_QUERIES_AT_A_TIME = 1024
_CANDIDATES_AT_A_TIME = 512
_VALUES_AT_A_TIME = 1 << 20
# Doubles span 2,098 powers of two, which caps the number of tiers at about 8,400.
_TIERS_PER_DOUBLING = 4

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 19
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A candidate with the query's id is skipped, and
    ties are broken by ascending id. If both embeddings are integral, scores are exact longs that
    saturate on overflow; otherwise they are doubles. A block holds about ``block_values`` vector
    components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are preserved, while queries are deduplicated;
    distinct query vectors that share an id are ranked separately. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    # A unique row key lets duplicate candidates be spread across blocks.
    unique_key = monotonically_increasing_id()
    keyed_candidates = materialize(
        _with_norm(candidates, numeric_type).withColumn("row_key", unique_key)
    )
    tier_aggs = [
        "max(length) AS length",
        "max(size(embedding)) AS width",
        "count(*) AS rows",
    ]
    tiers = sorted(
        keyed_candidates.groupBy("tier").agg(*map(expr, tier_aggs)).collect(),
        reverse=True,
    )
    block_rows = max(block_values // max([1, *(tier.width for tier in tiers)]), k)

    distinct_queries = _with_norm(queries, numeric_type).drop("tier").distinct()
    keyed_queries = distinct_queries.withColumn(
        "row_key", xxhash64("vec_id", "embedding")
    )
    seeded_queries = materialize(
        _with_score_threshold(
            keyed_queries,
            _collect_seed_candidates(keyed_candidates, tiers, block_rows),
            k,
        )
    )
    tier_max_norms = [{"tier": tier.tier, "length": tier.length} for tier in tiers]
    tier_bounds = nested_literal(
        tier_max_norms, "array<struct<tier: long, length: double>>"
    )
    norm_bound = col("length") * (1 + _BOUND_TOLERANCE)
    eligible_tiers = F.filter(
        tier_bounds, lambda tier: norm_bound * tier["length"] >= col("floor")
    )["tier"]
    query_side = seeded_queries.withColumns(
        {"tier": explode(eligible_tiers), "is_left": lit(True)}
    )
    candidate_side = keyed_candidates.withColumn("is_left", lit(False))
    join_input = query_side.unionByName(candidate_side, allowMissingColumns=True)

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_left"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        thresholds = tile["floor"].to_numpy()[is_query]
        vectors = as_matrix(tile["embedding"])
        query_idx, candidate_idx, scores = scan_top_k(
            vectors[is_query],
            ids[is_query],
            vectors[~is_query],
            ids[~is_query],
            k,
            thresholds,
        )
        keys = tile["row_key"].to_numpy()[is_query][query_idx]
        columns = [
            ids[is_query][query_idx],
            keys,
            ids[~is_query][candidate_idx],
            scores,
        ]
        return pa.table(columns, ["query_id", "row_key", "vec_id", "score"])

    hits = (
        build_join_tiles(join_input, ["tier"], col("row_key"), lit(1 / block_rows))
        .groupBy("tier", *BLOCK_COLUMNS)
        .applyInArrow(
            search_tile,
            f"query_id long, row_key long, vec_id long, score {numeric_type}",
        )
    )
    rank_window = Window.partitionBy("query_id", "row_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scan_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> Hits:
    """Return query indices, candidate indices and scores for each query's top ``k`` hits.

    Hits below a query's threshold are excluded. ``thresholds`` is raised in place to each query's
    k-th best score.
    """
    reduced_queries, reduced_candidates = _project_with_residual_norm(
        queries.astype(float), candidates.astype(float)
    )
    query_norms, candidate_norms = (
        np.linalg.norm(matrix, axis=1)
        for matrix in (reduced_queries, reduced_candidates)
    )
    scan_order = np.argsort(-candidate_norms, kind="stable")
    empty_hits = (
        np.empty(0, np.intp),
        np.empty(0, np.intp),
        np.empty(0, queries.dtype),
    )

    def search_batch(rows: np.ndarray) -> Hits:
        top_hits = empty_hits
        for start in range(0, len(candidates), _CANDIDATES_AT_A_TIME):
            block = scan_order[start : start + _CANDIDATES_AT_A_TIME]
            rows = rows[
                query_norms[rows] * candidate_norms[block[0]] * (1 + _BOUND_TOLERANCE)
                >= thresholds[rows]
            ]
            if not len(rows):
                break
            cutoffs = (
                thresholds[rows]
                - _BOUND_TOLERANCE * query_norms[rows] * candidate_norms[block[0]]
            )
            upper_bounds = reduced_queries[rows] @ reduced_candidates[block].T
            row_pos, block_pos = np.nonzero(upper_bounds >= cutoffs[:, None])
            query_idx = rows[row_pos]
            candidate_idx = block[block_pos]
            scores = _exact_scores(queries, query_idx, candidates, candidate_idx)
            is_hit = (scores >= thresholds[query_idx]) & (
                query_ids[query_idx] != candidate_ids[candidate_idx]
            )
            new_hits = query_idx[is_hit], candidate_idx[is_hit], scores[is_hit]
            top_hits = _keep_top_k(
                tuple(map(np.append, top_hits, new_hits)), candidate_ids, k, thresholds
            )
        return top_hits

    query_batches = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERIES_AT_A_TIME + 1
    )
    return tuple(map(np.concatenate, zip(*map(search_batch, query_batches))))


def _with_norm(vectors: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows and add the Euclidean norm (``length``) and its ``tier``."""
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite(col("embedding"))).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    tier = floor(_TIERS_PER_DOUBLING * log2(greatest("length", lit(5e-324))))
    return valid_df.withColumn("length", norm).withColumn("tier", tier)


def _collect_seed_candidates(
    candidates: DataFrame, tiers: list[Row], max_rows: int
) -> pa.Table:
    """Sample up to ``max_rows`` candidates from the fewest top tiers that contain that many.

    ``tiers`` must be sorted in descending order.
    """
    tier_offsets = lengths_to_offsets([tier.rows for tier in tiers])
    top_tiers = [
        tier.tier for tier, offset in zip(tiers, tier_offsets) if offset < max_rows
    ]
    top_candidates = candidates.filter(col("tier").isin(top_tiers))
    return hash_sample(top_candidates, xxhash64("row_key"), max_rows).toArrow()


def _with_score_threshold(
    queries: DataFrame, seed_candidates: pa.Table, k: int
) -> DataFrame:
    """Add a ``floor`` column with each query's k-th best score among ``seed_candidates``."""

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_ids = seed_candidates["vec_id"].to_numpy()
        for batch in slice_batches(batches, "embedding", _VALUES_AT_A_TIME):
            chunks = [
                batch["embedding"],
                *seed_candidates["embedding"].cast(batch["embedding"].type).chunks,
            ]
            batch_queries, candidates = np.split(
                as_matrix(pa.chunked_array(chunks)), [len(batch)]
            )
            thresholds = np.full(len(batch), -np.inf)
            scan_top_k(
                batch_queries,
                batch["vec_id"].to_numpy(),
                candidates,
                candidate_ids,
                k,
                thresholds,
            )
            yield batch.append_column("floor", pa.array(thresholds))

    return queries.mapInArrow(add_thresholds, f"{queries.schema.toDDL()}, floor double")


def _project_with_residual_norm(
    queries: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Project both matrices onto the candidates' top singular vectors and append residual norms.

    Norms are preserved, and the resulting inner products are upper bounds on the exact ones.
    """
    r_factor = np.linalg.qr(candidates, mode="r")
    _, singular_values, axes = np.linalg.svd(r_factor, full_matrices=False)
    energy = np.cumsum(singular_values**2)
    axes = axes[: np.searchsorted(energy, _HEAD_ENERGY * energy.max(initial=0)) + 1]

    def project(vectors: np.ndarray) -> np.ndarray:
        projected = vectors @ axes.T
        return np.column_stack(
            [projected, np.linalg.norm(vectors - projected @ axes, axis=1)]
        )

    return [project(queries), project(candidates)]


def _exact_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each indexed query-candidate pair, in the vectors' dtype."""
    num_chunks = len(query_idx) * queries.shape[1] // _VALUES_AT_A_TIME + 1
    pairs = zip(
        np.array_split(query_idx, num_chunks), np.array_split(candidate_idx, num_chunks)
    )
    return np.concatenate(
        [_rowwise_inner_products(queries[q], candidates[c]) for q, c in pairs]
    )


def _rowwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Sum strictly left to right, so a pair gets the same floating-point score in every tile.
    float_scores = np.multiply(left, right, dtype=float).cumsum(axis=1)[:, -1]
    if left.dtype.kind == "f":
        return float_scores
    limits = np.iinfo(np.int64)
    int_scores = np.einsum("ij,ij->i", left, right)
    overflows = [float_scores >= limits.max, float_scores <= limits.min]
    return np.select(overflows, [limits.max, limits.min], int_scores)


def _keep_top_k(
    hits: Hits, candidate_ids: np.ndarray, k: int, thresholds: np.ndarray
) -> Hits:
    """Keep each query's top ``k`` hits and set its threshold in place to the k-th score, if any."""
    query_idx, candidate_idx, scores = hits
    order = np.lexsort((~candidate_ids[candidate_idx], scores, -query_idx))[::-1]
    ranks = concatenated_ranges(1, np.bincount(query_idx))
    thresholds[query_idx[order[ranks == k]]] = scores[order[ranks == k]]
    return tuple(values[order[ranks <= k]] for values in hits)
