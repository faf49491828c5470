"""Group near-duplicate embeddings by cosine similarity, using binary codes to prune candidates.

Identical vectors are deduplicated first. Each distinct vector is assigned to one index cell, and
only its binary code is replicated to the nearby cells it probes (`binary_codes`). The full vector
is fetched for an exact cosine only if the estimate's upper confidence bound reaches the threshold.
Large cells are split into tiles that return link counts and spanning edges, so no stage
materializes all pairs in a group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from epilake.llm.batches import (
    binary_array,
    list_array,
    get_bytes_and_offsets,
    slice_batches,
)
from epilake.llm.binary_codes import CellIndex, Quantiser, rescale_rows, normalise_rows
from epilake.llm.components import (
    connected_components,
    spanning_edges,
    with_component_min,
)
from epilake.llm.joins import BLOCK_COLUMNS, build_join_tiles
from epilake.llm.sampling import hash_sample
from epilake.llm.vectors import as_matrix, is_finite
from epilake.runtime import materialize

# Exceeds the worst-case float32 rounding error in a similarity estimate.
_ROUNDING_TOLERANCE = 1e-4
# Codes are small, so a block holds many more of them and a cell's vectors are rarely replicated.
_CODES_PER_VECTOR = 32
_VALUES_AT_A_TIME = 1 << 17
_CODES_AT_A_TIME = 2048


@dataclass(frozen=True)
class SearchSettings:
    """Recall and sizing parameters for the approximate neighbour search.

    The index is fitted on a hash-based sample of at most ``sample_values`` vector components and
    then applied to every vector. Each cell holds about ``cell_rows`` vectors. Enough cells are
    probed to reach ``recall`` for pairs exactly at the threshold; closer pairs have higher recall.
    A pair is verified exactly if its estimate is within ``confidence`` standard errors of the
    threshold or above it. Each side of a tile holds about ``block_rows`` vectors.
    """

    recall: float = 0.99
    confidence: float = 3.0
    cell_rows: int = 512
    block_rows: int = 1024
    sample_values: int = 1 << 21
    seed: int = 0


def group_by_cosine_similarity(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``; there are
    no false positives. ``n_links`` counts directly linked rows, ``component_id`` is the smallest id
    in the connected component, and the row with that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other and get the same result. A
    row with a null id is linked normally but never kept. Other columns are ignored, and empty input
    produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    is_valid = is_finite(col("embedding")) & exists("embedding", lambda x: x != 0)
    hashes = array(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    rows = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        when(is_valid, hashes).alias("fingerprint"),
    )
    unique_vectors = materialize(
        rows.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    edges = materialize(_find_neighbours(unique_vectors, threshold, settings))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.filter(col("node") != col("other")))
    nodes = with_component_min(
        unique_vectors.drop("embedding"), components, "component_id"
    )
    joined = rows.join(
        materialize(nodes.join(degrees, "node", "left")), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_neighbours(
    vectors: DataFrame, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Return edges from ``node`` to ``other``, each with a partial ``links`` count for the node."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    if not count:
        return vectors.select(
            "node", col("node").alias("other"), col("copies").alias("links")
        )
    sampled = hash_sample(
        vectors, col("fingerprint")[0], settings.sample_values // width + 1
    )
    sample = normalise_rows(as_matrix(sampled.select("embedding").toArrow()[0], width))
    quantiser = Quantiser.fit(sample, settings.seed)
    index = CellIndex.fit(
        sample, quantiser, count / settings.cell_rows, threshold, settings.recall
    )
    matcher = _TileMatcher(quantiser, index, threshold, settings.confidence)

    nodes = vectors.select("node", "copies", "embedding")
    code_schema = "code binary, factors array<float>, cells array<long>"
    encoded = materialize(
        nodes.mapInArrow(matcher.encode, f"{nodes.schema.toDDL()}, {code_schema}")
    )

    def apply_per_tile(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        row_weight = when(isnull("embedding"), 1 / _CODES_PER_VECTOR).otherwise(1)
        tiled = build_join_tiles(
            rows, ["cell"], col("node"), row_weight / settings.block_rows
        )
        return tiled.groupBy("cell", *BLOCK_COLUMNS).applyInArrow(
            lambda tile: func(tile), schema
        )

    queries = encoded.select("node", "code", "factors", explode("cells").alias("cell"))
    targets = encoded.select("node", "embedding", col("cells")[0].alias("cell"))
    cell_members = queries.unionByName(targets, True).withColumn(
        "is_left", isnotnull("code")
    )
    candidates = apply_per_tile(
        cell_members, matcher.screen, "cell long, node long, is_left boolean"
    )
    candidate_vectors = materialize(candidates.distinct().join(encoded, "node"))
    return apply_per_tile(
        candidate_vectors, matcher.verify, "node long, other long, links long"
    )


@dataclass(frozen=True)
class _TileMatcher:
    """Executor-side matching of queries probing a cell (left) to targets indexed in it (right)."""

    quantiser: Quantiser
    index: CellIndex
    threshold: float
    confidence: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's ``code``, its ``factors`` and the ``cells`` that it probes."""
        for batch in slice_batches(batches, "embedding", _VALUES_AT_A_TIME):
            unit_vectors = normalise_rows(self._vectors(batch))
            codes, factors = self.quantiser.encode(unit_vectors)
            cells = self.index.cells(self.quantiser.rotate(unit_vectors))
            for name, build_array, matrix in (
                ("code", binary_array, codes),
                ("factors", list_array, factors),
                ("cells", list_array, cells),
            ):
                offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
                batch = batch.append_column(name, build_array(matrix.ravel(), offsets))
            yield batch

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows in at least one candidate pair that passes the binary code filter."""
        queries, targets = _split_tile_sides(tile)
        candidates = []
        target_mask = np.zeros(len(targets), bool)
        for start in range(0, len(queries), _CODES_AT_A_TIME):
            query_batch = queries.slice(start, _CODES_AT_A_TIME)
            pair_mask = self._undecided(query_batch, targets)
            candidates.append(query_batch.filter(pair_mask.any(axis=1)))
            target_mask |= pair_mask.any(axis=0)
        candidates.append(targets.filter(target_mask))
        return pa.concat_tables(candidates).select(["cell", "node", "is_left"])

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs exactly and return each linked node's link count and component."""
        queries, targets = _split_tile_sides(tile)
        pair_mask = self._undecided(queries, targets) & _canonical_pair_mask(
            queries, targets
        )
        cosines = _exact_cosines(
            self._vectors(queries), self._vectors(targets), pair_mask
        )
        linked = np.zeros_like(pair_mask)
        linked[pair_mask] = cosines >= self.threshold

        query_nodes = queries["node"].to_numpy()
        target_nodes = targets["node"].to_numpy()
        link_counts = (
            linked @ targets["copies"].to_numpy(),
            queries["copies"].to_numpy() @ linked,
        )
        rows, columns = np.nonzero(linked)
        component_by_node = dict(
            zip(*spanning_edges(query_nodes[rows], target_nodes[columns]))
        )
        nodes = np.append(query_nodes, target_nodes)
        links = np.append(*link_counts)
        components = np.array([component_by_node.get(node, node) for node in nodes])
        return pa.table({"node": nodes, "other": components, "links": links}).filter(
            links > 0
        )

    def _undecided(self, queries: pa.Table, targets: pa.Table) -> np.ndarray:
        codes = get_bytes_and_offsets(queries["code"].combine_chunks())[0].reshape(
            len(queries), -1
        )
        unit_vectors = normalise_rows(self._vectors(targets))
        factors = as_matrix(queries["factors"])
        upper_bounds = self.quantiser.estimate(
            codes, factors, unit_vectors, self.confidence
        )
        is_different_node = (
            queries["node"].to_numpy()[:, None] != targets["node"].to_numpy()
        )
        return is_different_node & (
            upper_bounds >= self.threshold - _ROUNDING_TOLERANCE
        )

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return as_matrix(rows["embedding"], len(self.quantiser.mean))


def _split_tile_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_left = tile["is_left"].to_numpy()
    return tile.filter(is_left), tile.filter(~is_left)


def _exact_cosines(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Compute double-precision cosines for only the left/right pairs set in ``pair_mask``."""
    left, right = rescale_rows(left), rescale_rows(right)
    products = np.concatenate(
        [right[row_mask] @ row for row, row_mask in zip(left, pair_mask)]
    )
    rows, columns = np.nonzero(pair_mask)
    return products / (
        np.linalg.norm(left, axis=1)[rows] * np.linalg.norm(right, axis=1)[columns]
    )


def _canonical_pair_mask(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    """Deduplicate pairs that probe each other's cells, keeping the smaller node as the query."""
    primary_cells, inverse = np.unique(
        as_matrix(queries["cells"])[:, 0], return_inverse=True
    )
    probed_cells = as_matrix(targets["cells"])
    is_mutual = np.array(
        [(probed_cells == cell).any(axis=1) for cell in primary_cells]
    )[inverse]
    return ~is_mutual | (
        queries["node"].to_numpy()[:, None] < targets["node"].to_numpy()
    )
