"""Resample a corpus so that its sources match target weights, measured in words.

Each document gets a hash-based random key. A source is repeated for as many full epochs as its word
budget allows, then sampled in key order until the budget is exhausted. Distributed prefix sums over
the range-sorted keys find the exact cutoff word, regardless of source size. The result is a plan
with one row per source, so mixing never sorts the text. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_substr,
    sequence,
    struct,
    when,
    xxhash64,
)

from epilake.llm.columns import (
    evaluate_once,
    unique_column_name,
    text_or_empty,
    word_count,
)
from epilake.llm.ranges import running_totals
from epilake.runtime import materialize


@dataclass(frozen=True)
class MixPlan:
    """A per-source sampling plan. Apply it to the same documents it was computed from.

    ``sources`` has one row per source, with its ``source_size`` and ``target`` in words, its number
    of full ``epochs``, and the cutoff (``cut``) for the final partial epoch.
    """

    sources: DataFrame
    seed: int

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``size``, its source's ``source_size`` and ``target``, and ``taken``.

        ``taken`` is the number of words sampled from the row across all epochs. Existing columns
        with these names are overwritten.
        """
        alloc_col = unique_column_name(docs, "share")
        fields = {
            name: col(alloc_col)[name]
            for name in ("size", "source_size", "target", "taken")
        }
        return self._with_share(docs, alloc_col).withColumns(fields).drop(alloc_col)

    def mix(self, docs: DataFrame, whole_documents: bool = False) -> DataFrame:
        """Return one copy of each row per epoch that samples it, keeping the input columns.

        The last copy of the document at a source's cutoff is truncated to fit the word budget,
        unless ``whole_documents`` is set. Rows with no words are dropped.
        """
        alloc_col = unique_column_name(docs, "share")
        remaining = unique_column_name(docs, "words_left")
        size = col(alloc_col)["size"]
        sampled = col(alloc_col)["taken"]
        epoch_budgets = when(sampled > 0, sequence(sampled, lit(1), -size))
        mixed_df = self._with_share(docs, alloc_col).withColumn(
            remaining, explode(epoch_budgets)
        )
        if not whole_documents:
            truncated = regexp_substr(
                "text", format_string(r"^(?:\s*+\S++){%d}+", remaining)
            )
            text = when(col(remaining) < size, truncated).otherwise(col("text"))
            mixed_df = mixed_df.withColumn("text", text)
        return mixed_df.drop(alloc_col, remaining)

    def _with_share(self, docs: DataFrame, col_name: str) -> DataFrame:
        """Add the four allocation fields described in `allot` as a single struct column."""
        plan = col(col_name)
        key = _random_key(self.seed)
        cutoff = plan["cut"]

        def allocate(size: Column) -> Column:
            partial_epoch_words = (
                when(key < cutoff["key"], size)
                .when(
                    key == cutoff["key"],
                    _integer_divide(cutoff["taken"] * size, cutoff["size"]),
                )
                .otherwise(0)
            )
            return struct(
                size.alias("size"),
                plan["source_size"].alias("source_size"),
                plan["target"].alias("target"),
                (plan["epochs"] * size + partial_epoch_words).alias("taken"),
            )

        # Spark broadcasts the materialized plan if it is small, and otherwise splits the skewed
        # join partitions of large sources.
        plan_df = self.sources.select(struct("*").alias(col_name))
        joined_df = docs.join(plan_df, _source_key().eqNullSafe(plan["source"]))
        return joined_df.withColumn(
            col_name, evaluate_once(word_count(text_or_empty()), allocate)
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to sources by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Weights are summed per source, and
    sources without a positive weight are not sampled. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. A source's
    budget is its target rounded to a whole word.

    A null source is treated as its own source, and null text counts as zero words. Texts of any
    length are counted in full. The sampling key hashes the seed, id and text, so null or duplicate
    ids are safe and the plan is deterministic across partitionings and reruns. Rows with the same
    id and text share a key; if the cutoff falls on it, the remaining budget is split evenly among
    them, rounded down. Empty input produces an empty plan.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    grouped = docs.groupBy(
        _source_key().alias("source"), _random_key(seed).alias("key")
    )
    sizes = materialize(grouped.agg(F.sum(word_count(text_or_empty())).alias("size")))
    targets = _with_capped_targets(
        _join_source_weights(sizes, weights), share, max_epochs
    )

    source_size = greatest("source_size", lit(1))
    budget = least(
        F.round("target").cast("long"), floor(max_epochs * col("source_size"))
    )
    budgets = targets.withColumns(
        {"epochs": _integer_divide(budget, source_size), "rest": budget % source_size}
    )
    return MixPlan(
        materialize(_with_sampling_cutoffs(materialize(budgets), sizes)), seed
    )


def rotating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(_source_key().alias("source")).distinct()
    counted = sources.withColumns({"is_null": isnull("source"), "sources": lit(1)})
    ranked = running_totals(counted, ["is_null", "source"], ["sources"])
    index = (col("sources_before") % len(pattern)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, pattern))), index).alias("weight")
    )


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the total ``source_size`` and ``weight`` of each source that has documents."""
    typed_weights = weights.select(
        _source_key().alias("source"), col("weight").cast("double")
    )
    totals = (
        sizes.unionByName(typed_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
    )
    return materialize(totals.filter(isnotnull("source_size")))


def _with_capped_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, up to its epoch cap.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Each source gives
    a candidate scale by assuming all earlier sources are capped. No candidate is too high and one
    is exact, so the maximum is the correct scale.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter(col("weight") > 0)
    with_ratio = weighted.withColumn("room", col("source_size") / col("weight"))
    prefix_sums = running_totals(
        with_ratio, ["room", "source"], ["source_size", "weight"]
    )
    remaining_words = share * (total_words or 0) - max_epochs * col(
        "source_size_before"
    )
    remaining_weight = greatest((total_weight or 0.0) - col("weight_before"), "weight")
    scale = prefix_sums.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = least(scale * col("weight"), float(max_epochs) * col("source_size"))
    return sources.withColumn("target", target)


def _with_sampling_cutoffs(budgets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each source's ``cut``: the key that exhausts ``rest``, its size and its sampled words."""
    prefix_sums = running_totals(sizes, ["key"], ["size"], group=["source"])
    prefix_sums = prefix_sums.withColumnRenamed("source", "cut_source")
    join_cond = col("source").eqNullSafe(col("cut_source"))
    taken = col("rest") - col("size_before")
    at_cutoff = prefix_sums.join(budgets, join_cond).filter(
        (taken > 0) & (taken <= col("size"))
    )
    cutoffs = at_cutoff.select(
        "cut_source", struct("key", "size", taken.alias("taken")).alias("cut")
    )
    return budgets.join(cutoffs, join_cond, "left").drop("cut_source", "rest")


def _source_key() -> Column:
    return col("source").cast("string")


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
