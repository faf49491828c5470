"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epilake.llm import jaccard_join, joins, segment_census
from epilake.llm.jaccard_join import drop_near_duplicates, group_by_jaccard_similarity
from epilake.llm.segment_index import SegmentIndex, allocate_probes
from epilake.llm.segments import Partitioning, shingle_sets
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    make_document_rows,
    random_text,
    reference_connected_components,
    words_of,
)
from tests.rows import collect_tuples


def make_shingles(text, width=5):
    words = words_of(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_groups(texts, threshold=0.75, width=5):
    sets = [make_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= min_similarity * len(left | right)
    ]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            reference_connected_components(len(sets), edges),
        )
    )


def borderline_sets(seed, threshold):
    """Generate pairs of texts of varied length with Jaccard similarity at or just below ``threshold``."""
    rng, texts = random.Random(seed), []
    for pair_id in range(150):
        union = [
            f"w{pair_id}x{n}"
            for n in range(rng.choice([3, 4, 8, 9, 16, 20, 36, 70, 150]))
        ]
        n_differences = int(len(union) * (1 - threshold) + 1e-9) + rng.randint(0, 1)
        split_index = rng.randint(0, n_differences)
        texts += [
            " ".join(union[split_index:]),
            " ".join(union[:split_index] + union[n_differences:]),
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.75, 0.9, 1.0])
def test_similar_sets_share_a_band_and_stay_within_max_differences(threshold):
    partitioning = Partitioning.for_threshold(threshold)
    for small, large in ((a, b) for b in range(1, 140) for a in range(1, b + 1)):
        valid_overlaps = [
            n
            for n in range(small + 1)
            if partitioning.are_similar(n, small + large - n)
        ]
        if valid_overlaps:
            band = partitioning.bands(small)[-1]
            difference_limits = [
                partitioning.max_differences(size, band) for size in (small, large)
            ]
            assert band in partitioning.bands(large)
            assert small + large - 2 * min(valid_overlaps) <= min(difference_limits)
            assert max(difference_limits) < partitioning.segment_count(band)


def test_probes_prefer_short_posting_lists_and_second_probe_requires_first():
    first_costs = np.array([0, 0, 50, 4, 3])
    second_costs = np.array([0, 9, 0, 0, 7])
    assert allocate_probes(first_costs, second_costs, needed=3).tolist() == [
        2,
        1,
        0,
        0,
        0,
    ]
    assert allocate_probes(first_costs, second_costs, needed=6).tolist() == [
        2,
        1,
        0,
        2,
        1,
    ]


def test_index_finds_all_matches_with_few_false_positives_from_shared_passages():
    texts = [f"{random_text('passage', 60)} {random_text(n, 40)}" for n in range(200)]
    texts += borderline_sets(0, 0.75)
    sets = list(shingle_sets(pa.array(texts), width=1))
    index = SegmentIndex(sets, Partitioning.for_threshold(0.75))
    is_candidate = np.array([index.candidates(shingles) for shingles in sets])
    assert all(
        is_candidate[n, root] and is_candidate[root, n]
        for n, _, root in brute_force_jaccard_groups(texts, width=1)
    )
    assert is_candidate[:200, :200].mean() < 0.05


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_finds_all_pairs_at_threshold(spark, threshold):
    texts = borderline_sets(1, threshold)
    groups_df = group_by_jaccard_similarity(
        documents(spark, make_document_rows(texts)), threshold, width=1
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_jaccard_groups(
        texts, threshold, width=1
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_groups_chains_and_shared_passages_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 30)
    monkeypatch.setattr(jaccard_join, "_LARGE_FAMILY", 20)
    monkeypatch.setattr(segment_census, "_SHINGLES_PER_BUCKET", 3000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    base_words = random_text("base", 90).split()
    chain_words = random_text("story", 400).split()

    def make_variant(n_edits):
        edit_positions = rng.sample(range(len(base_words)), n_edits)
        words = [
            random_text(rng.random(), 1) if n in edit_positions else w
            for n, w in enumerate(base_words)
        ]
        return " ".join(words)

    texts = [make_variant(rng.choice([0, 1, 1, 2, 3])) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [
        f"{random_text('passage', 50)} {random_text(n, rng.randint(3, 40))}"
        for n in range(80)
    ]
    texts += [random_text(f"alone {n}", rng.randint(1, 200)) for n in range(100)]
    rng.shuffle(texts)
    assert sorted(
        collect_tuples(
            group_by_jaccard_similarity(documents(spark, make_document_rows(texts)))
        )
    ) == brute_force_jaccard_groups(texts)


def test_cost_is_linear_in_group_size_when_first_set_is_an_outlier(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 20)
    # Use document IDs as set IDs so the outlier comes first in every posting list.
    monkeypatch.setattr(
        F, "monotonically_increasing_id", lambda: col("first.document.id")
    )
    sets_processed = spark.sparkContext.accumulator(0)
    original_merge = jaccard_join.merge_similar
    monkeypatch.setattr(
        jaccard_join,
        "merge_similar",
        lambda *args: sets_processed.add(len(args[2])) or original_merge(*args),
    )
    base_words = [f"w{n}" for n in range(90)]
    outlier = " ".join([*base_words[:67], "outlier"])
    texts = [outlier, *(" ".join([*base_words, f"copy{n}"]) for n in range(400))]
    groups_df = group_by_jaccard_similarity(
        documents(spark, make_document_rows(texts)), width=1
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_jaccard_groups(
        texts, width=1
    )
    assert sets_processed.value < 5 * len(texts)


def test_lookup_rows_are_not_duplicated_per_tile_for_sets_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 20)
    lookup_row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "lookup_side",
        lambda df: lookup_row_counts.append(df.count()) or df,
    )
    base_words = [f"w{n}" for n in range(70)]
    texts = [
        " ".join([*base_words, *(f"own{n}x{k}" for k in range(12))]) for n in range(300)
    ]
    texts += [f"{text} more" for text in texts[:5]]
    groups_df = group_by_jaccard_similarity(
        documents(spark, make_document_rows(texts)), width=1
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_jaccard_groups(
        texts, width=1
    )
    assert max(lookup_row_counts) < 5 * len(texts)


def test_short_texts_are_one_shingle_and_only_ascii_case_is_ignored(spark):
    texts = [
        "a b",
        " A\nB ",
        "b a",
        "ab",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "x " * 5,
        "x " * 90,
    ]
    groups = sorted(
        collect_tuples(
            group_by_jaccard_similarity(documents(spark, make_document_rows(texts)))
        )
    )
    assert [group for _, _, group in groups] == [0, 0, 2, 3, 4, 5, 6, 7, 8, 8]
    assert {size for _, size, _ in groups} == {1}


def test_returns_one_result_per_edge_case_row(odd_docs, no_docs):
    expected = [
        (doc_id, len(make_shingles(text)), doc_id)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_tuples(group_by_jaccard_similarity(odd_docs)), expected)
    assert group_by_jaccard_similarity(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    duplicates = [
        document(None, random_text("twice", 30)),
        document(99, random_text("nameless", 31)),
    ]
    docs = odd_docs.unionByName(documents(spark, duplicates), allowMissingColumns=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row for row in collect_tuples(docs) if row[0] is not None or row[1] is None
    }
    assert_same_rows(collect_tuples(deduplicated_df), list(expected))
