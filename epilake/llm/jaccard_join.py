"""Group documents by exact shingle Jaccard similarity, using universe partitioning (`segments`).

1. Deduplicate identical shingle sets, regardless of the number of copies.
2. Prune sets that have too many unique segments to match any other set (`segment_census`).
3. For each remaining set, select the segments with the shortest posting lists, just enough that any
   similar set must select one of them too. Sets that select the same list share a candidate bucket
   (the ``meeting`` column).
4. In large clusters of near duplicates, first verify each set against a few representatives. This
   connects most of the cluster in linear time, and those sets are not compared again.
5. Pack each bucket's sets into bounded blocks and pair the blocks into tiles. Each tile indexes
   segments and their one-deletion neighbourhoods, allocates every set's probes by cost and verifies
   the candidates (`segment_index`).

Tiles return only spanning edges, so no stage materializes all pairs in a group. Sets that step 4
leaves outside a bucket's largest component must still be compared with all of its blocks, or an
edge could be missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    every,
    explode,
    inline,
    isnull,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from epilake.llm.batches import (
    list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    value_lengths,
    slice_batches,
    sliced_udf,
)
from epilake.llm.columns import document_key, unique_column_name, text_or_empty
from epilake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
    with_component,
    with_component_min,
)
from epilake.llm.joins import (
    BLOCK_COLUMNS,
    replicate_to_tiles,
    assign_blocks,
    lookup_side,
)
from epilake.llm.segment_census import summarise_shingle_set, count_shared_segments
from epilake.llm.segment_index import merge_similar
from epilake.llm.segments import Partitioning, shingle_sets
from epilake.runtime import materialize

# One side of a tile holds about this many shingles or this many sets, whichever comes first.
_BLOCK_SHINGLES, _BLOCK_SETS = 300_000, 700
# If at least this many sets share an anchor, verify them against representatives first.
_LARGE_FAMILY = 100
_NUM_REPRESENTATIVES = 8


def group_by_jaccard_similarity(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    A document's shingle set holds its distinct ``width``-word n-grams after ASCII lowercasing; a
    shorter text yields one shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, with no false negatives. Shingles are compared by 64-bit hash, and texts
    are never truncated.

    Null and blank texts have no shingles and are never linked. Duplicate rows and rows sharing an
    id each produce an output row. A row with a null id is linked normally, and ``component_id`` is
    null only if every id in the group is. Other columns are ignored; empty input produces no rows.

    ``docs`` is read three times and must return the same rows in the same order each time, as
    stored tables do.
    """
    grouped = _assign_duplicate_groups(
        docs, Partitioning.for_threshold(threshold), width
    )
    return grouped.select(
        col("document.id").alias("doc_id"),
        "n_shingles",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_jaccard_similarity` group.

    All columns are preserved. Null ids sort last, and ties are broken by hash. Rows without words
    are always kept.
    """
    grouped = _assign_duplicate_groups(
        docs, Partitioning.for_threshold(threshold), width
    )
    key_counts = (
        grouped.filter(col("n_shingles") > 0).groupBy("document", "leader").count()
    )
    is_leader = col("document") == col("leader")
    duplicates = materialize(key_counts.filter(~is_leader | (col("count") > 1)))

    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "turn")

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        lookup = lookup_side(keys.select(col("document").alias(key_col)))
        return docs.join(lookup, document_key() == col(key_col), how)

    unique_docs = filter_docs(duplicates, "anti")
    duplicate_leaders = duplicates.filter(is_leader)
    if duplicate_leaders.isEmpty():
        return unique_docs
    window = Window.partitionBy(document_key()).orderBy(xxhash64(to_json(struct("*"))))
    ranked = filter_docs(duplicate_leaders, "semi").withColumn(
        rank_col, row_number().over(window)
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _assign_duplicate_groups(
    docs: DataFrame, partitioning: Partitioning, width: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and its group's ``leader`` key."""
    summarised = docs.select(document_key(), summarise_shingle_set(partitioning, width))
    rows = materialize(summarised.toDF("document", "set").select("document", "set.*"))
    null_id_last = struct(isnull("document.id").alias("lacks_id"), "document")
    sets = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "slots")
        .agg(F.min(null_id_last).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )

    candidates = materialize(_find_candidate_sets(docs, sets, partitioning, width))
    postings = materialize(
        _select_posting_lists(_build_index_entries(candidates, partitioning))
    )
    components = connected_components(
        _find_similarity_edges(_build_anchor_blocks(postings), candidates, partitioning)
    )
    extra_edges = _find_similarity_edges(
        _build_posting_list_blocks(postings, components), candidates, partitioning
    )
    components = connected_components(components.union(extra_edges))

    leaders = with_component_min(
        sets.select("node", "fingerprint", "first"), components, "first"
    )
    joined = rows.join(materialize(leaders), "fingerprint", "left")
    leader = coalesce("first.document", "document").alias("leader")
    return joined.select("document", "n_shingles", leader)


def _find_candidate_sets(
    docs: DataFrame, sets: DataFrame, partitioning: Partitioning, width: int
) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``shingles`` for sets that may match in ``bands``."""
    total_shingles = sets.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    slots = sets.select("node", "n_shingles", "first.document", inline("slots"))
    candidates = materialize(
        slots.join(
            count_shared_segments(docs, partitioning, width, total_shingles),
            "slot",
            "left",
        )
        .filter(zeroifnull("shared") > col("may_share"))
        .groupBy("node", "n_shingles", "document")
        .agg(collect_list(struct("band", "may_share")).alias("bands"))
    )

    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in shingle_sets(texts, width)], pa.binary()
        )

    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    candidate_texts = texts.join(lookup_side(candidates), "document").dropDuplicates(
        ["node"]
    )
    shingles = sliced_udf(pack_shingle_sets, "binary")(col("text"))
    return candidate_texts.select(
        "node", "n_shingles", "bands", shingles.alias("shingles")
    )


def _build_index_entries(
    candidates: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return the ``signature`` of every non-empty segment for each ``node`` and ``band``.

    Two similar sets can lack a common non-empty segment only if both have too few of them. These
    rare sets also get a fallback signature for the whole band. ``is_guest`` marks a set in bands
    below its own, where it only searches for smaller matches.
    """

    def compute_signatures(packed: bytes, band: int, max_shared: int) -> np.ndarray:
        occupied = partitioning.occupied_signatures(
            np.frombuffer(packed, np.uint64), band
        )
        return (
            np.append(occupied, np.uint64(band)) if max_shared < 0 else occupied
        ).view(np.int64)

    def with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            columns = (
                batch[name].to_pylist() for name in ("shingles", "band", "may_share")
            )
            signatures = list(map(compute_signatures, *columns))
            lists = list_array(
                np.concatenate(signatures),
                lengths_to_offsets(list(map(len, signatures))),
            )
            yield batch.drop_columns("shingles").append_column("signature", lists)

    slots = candidates.select("shingles", "node", "n_shingles", inline("bands"))
    slots = slots.withColumn("is_guest", col("n_shingles") > F.pow(2, "band")).drop(
        "n_shingles"
    )
    schema = (
        "node long, band int, may_share int, is_guest boolean, signature array<long>"
    )
    return slots.mapInArrow(with_signatures, schema).withColumn(
        "signature", explode("signature")
    )


def _select_posting_lists(entries: DataFrame) -> DataFrame:
    """Select posting lists per ``node`` and ``band``, identified by their ``heads`` (lowest nodes).

    Each set skips its ``may_share`` longest lists. Similar sets differ in too few segments for
    either to skip the shortest list they share. A set's ``anchor`` is the most frequent head of its
    lists, and its ``typicality`` is the sum of their lengths. Lists containing only ``is_guest``
    entries are dropped, since those sets are compared in a higher band.
    """
    list_stats = entries.groupBy("signature").agg(
        count("*").alias("length"),
        F.min("node").alias("head"),
        every("is_guest").alias("idle"),
    )
    active_lists = list_stats.filter((col("length") > 1) & ~col("idle")).drop("idle")
    active_entries = entries.join(materialize(active_lists), "signature")
    longest_first = Window.partitionBy("node", "band").orderBy(
        desc("length"), "signature"
    )
    is_selected = row_number().over(longest_first) > col("may_share")
    return (
        active_entries.withColumn("picked", when(is_selected, col("head")))
        .groupBy("node", "band")
        .agg(
            collect_set("picked").alias("heads"),
            mode("head").alias("anchor"),
            F.sum("length").alias("typicality"),
        )
    )


def _build_anchor_blocks(postings: DataFrame) -> DataFrame:
    """Build buckets that compare each large anchor group against only a few representatives.

    The anchor itself is just the lowest node on the group's posting lists and may not be similar to
    any member.
    """
    anchor_counts = postings.groupBy("anchor").count()
    frequent_anchors = materialize(anchor_counts.filter(col("count") >= _LARGE_FAMILY))
    members = postings.join(lookup_side(frequent_anchors), "anchor").select(
        col("anchor").alias("meeting"), "node", "typicality"
    )
    representatives = members.groupBy(
        "meeting", pmod(xxhash64("node"), lit(_NUM_REPRESENTATIVES))
    ).agg(max_by("node", struct("typicality", "node")).alias("node"))
    left = members.select("meeting", "node", lit(True).alias("is_left")).distinct()
    right = representatives.select("meeting", "node", lit(False).alias("is_left"))
    return left.union(right).withColumn("component", col("node"))


def _build_posting_list_blocks(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Build buckets that compare all pairs except those within the bucket's largest component.

    Posting lists whose heads have the same anchor share a bucket, so a set is shuffled once for all
    of them.
    """
    anchors = postings.select("node", "band", "anchor").toDF("head", "band", "meeting")
    heads = postings.select("node", "band", explode("heads").alias("head"))
    bucket_nodes = (
        heads.join(anchors, ["head", "band"]).select("meeting", "node").distinct()
    )
    members = materialize(with_component(bucket_nodes, components))
    multi_component_buckets = materialize(
        members.groupBy("meeting", "component")
        .count()
        .groupBy("meeting")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    sides = array_distinct(array(lit(False), col("component") != col("largest")))
    joined = members.join(lookup_side(multi_component_buckets), "meeting")
    return joined.select(
        "meeting", "node", "component", explode(sides).alias("is_left")
    )


def _find_similarity_edges(
    buckets: DataFrame, candidates: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return edges connecting the components of all similar left/right pairs in each bucket."""
    members = materialize(buckets.join(candidates.select("node", "n_shingles"), "node"))
    row_weight = least(col("n_shingles") / _BLOCK_SHINGLES + 1 / _BLOCK_SETS, lit(1))
    assignments = materialize(
        assign_blocks(members, ["meeting"], col("node"), row_weight)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        block_sets = tile["sets"].combine_chunks()
        components, shingles = block_sets.flatten().flatten()
        data, offsets = get_bytes_and_offsets(shingles)
        is_left = tile["is_left"].to_numpy().repeat(value_lengths(block_sets))
        labels = components.to_numpy()
        merged_labels = merge_similar(
            data.view(np.uint64), offsets // 8, is_left, labels, partitioning
        )
        return pa.table(list(spanning_edges(labels, merged_labels)), ["node", "other"])

    assigned_sets = candidates.select("node", "shingles").join(
        lookup_side(assignments), "node"
    )
    blocks = assigned_sets.groupBy("meeting", "is_left", "own", "others").agg(
        collect_list(struct("component", "shingles")).alias("sets")
    )
    return (
        replicate_to_tiles(blocks)
        .groupBy("meeting", *BLOCK_COLUMNS)
        .applyInArrow(join_tile, EDGE_SCHEMA)
    )
