"""Train a log-bilinear language model on a corpus and use it to score documents.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. A token's
probability is its smoothed unigram frequency times a context factor from `log_bilinear`, normalised
over all training tokens plus one unknown token. Every training token is counted and trained on
once. Tokens are identified by 64-bit hashes.

Only the counts of frequent tokens, which are bounded in number, are shipped in task closures. The
remaining counts stay in a DataFrame and are joined; those tokens are too rare to cause join skew.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from epilake.llm.batches import (
    binary_array,
    list_array,
    get_bytes_and_offsets,
    run_start_mask,
    sliced_udf,
)
from epilake.llm.columns import text_or_empty
from epilake.llm.joins import lookup_side
from epilake.llm.log_bilinear import Contexts, Network, NormalisedNetwork
from epilake.llm.ranges import running_totals_within_key
from epilake.llm.words import split_words
from epilake.runtime import materialize

# Additive smoothing constant and the hash of the end-of-text token.
_SMOOTHING, _END = 0.5, 0
_COUNT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and training shard sizes.

    The ``symbols`` most common tokens get their own embeddings, and all others share one. A token
    is frequent if it makes up at least ``1 / max_frequent`` of the corpus, so at most
    ``max_frequent`` tokens qualify. Training splits the corpus across ``rounds`` rounds. In each
    round, tasks start from the same weights and train on about ``shard_tokens`` tokens each, and
    the resulting weights are averaged.
    """

    context: int = 3
    dimensions: int = 16
    symbols: int = 8192
    classes: int = 96
    learning_rate: float = 0.5
    rounds: int = 4
    shard_tokens: int = 2_000_000
    max_frequent: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens and their counts: end-of-text first, then by descending count."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: int

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index, or the vocabulary size for out-of-vocabulary tokens."""
        return (
            pc.index_in(tokens, pa.array(self.hashes))
            .fill_null(len(self.hashes))
            .to_numpy()
        )

    def symbols_of(self, ranks: np.ndarray) -> np.ndarray:
        """Map token ranks to network symbol ids. All out-of-range ranks share the last id."""
        return np.minimum(ranks, self.symbols - 1).astype(
            np.min_scalar_type(self.symbols)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` holds the ``count`` of each infrequent ``token``."""

    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    rare_counts: DataFrame
    network: NormalisedNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its unigram-only
        equivalent. ``n_known`` counts the tokens seen in training. A null or empty text has only
        the end-of-text token. Every row is scored separately, even with a null or duplicate id.
        Other columns are ignored.
        """
        text_stats = _make_scoring_udf(self.vocabulary, self.network)(text_or_empty())
        indexed = docs.select("doc_id", monotonically_increasing_id(), text_stats)
        rows = materialize(
            indexed.toDF("doc_id", "row", "text").select("doc_id", "row", "text.*")
        )
        rare_tokens = rows.select("row", explode("rare").alias("token")).join(
            self.rare_counts, "token"
        )
        rare_stats = rare_tokens.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_lift"),
        )
        unknown_log_prob = math.log10(
            _SMOOTHING / _smoothed_total(self.train_tokens, self.distinct_tokens)
        )
        base_score = (
            unknown_log_prob * col("n_tokens") + col("lift") + zeroifnull("rare_lift")
        )
        return rows.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the full text of every row, counting duplicate rows each time they occur.

    The result is deterministic across reruns and input partitionings. A model trained on an empty
    table contains only the unknown token and scores every text as 0.
    """
    count_udf = sliced_udf(
        _count_slice_tokens,
        "array<struct<token: long, count: long>>",
        _COUNT_SLICE_BYTES,
    )
    partial_counts = docs.select(count_udf(text_or_empty()).alias("counts")).select(
        inline("counts")
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    is_frequent = (col("count") >= num_tokens / settings.max_frequent) | (
        col("token") == _END
    )
    vocabulary = _build_vocabulary(
        counts.filter(is_frequent).toArrow(), settings.symbols
    )
    shape = (vocabulary.symbols, settings.context, settings.dimensions)
    network = Network.untrained(*shape, settings.seed)
    if num_tokens:
        shards = _build_training_shards(docs, vocabulary, num_tokens, settings)
        for round_idx in range(settings.rounds):
            round_shards = shards.filter(col("shard") % settings.rounds == round_idx)
            network = _averaged_round(
                network, round_shards, settings.learning_rate / (round_idx + 1)
            )

    symbol_counts = vocabulary.counts[: vocabulary.symbols - 1]
    priors = (symbol_counts + _SMOOTHING) / _smoothed_total(num_tokens, num_distinct)
    normalised = NormalisedNetwork(
        network, np.append(priors, 1 - priors.sum()), settings.classes
    )
    return LanguageModel(
        num_tokens, num_distinct, vocabulary, counts.filter(~is_frequent), normalised
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_slice_tokens(texts: pa.Array) -> pa.Array:
    """Count tokens across all texts, returning the totals in the last row and the rest empty."""
    tokens = np.sort(_tokenize(texts)[0])
    starts = np.flatnonzero(run_start_mask(tokens))
    counts = [tokens[starts], np.diff(starts, append=len(tokens))]
    offsets = np.append(np.zeros(len(texts), np.int64), len(starts))
    return list_array(pa.StructArray.from_arrays(counts, ["token", "count"]), offsets)


def _smoothed_total(num_tokens: int, num_distinct: int) -> float:
    return num_tokens + _SMOOTHING * (num_distinct + 1)


def _build_vocabulary(frequent_tokens: pa.Table, symbols: int) -> Vocabulary:
    hashes = frequent_tokens["token"].to_numpy()
    counts = frequent_tokens["count"].to_numpy()
    order = np.lexsort((hashes, -counts, hashes != _END))
    return Vocabulary(hashes[order], counts[order], min(symbols, len(order)) + 1)


def _build_training_shards(
    docs: DataFrame, vocabulary: Vocabulary, num_tokens: int, settings: ModelSettings
) -> DataFrame:
    """Encode each text as packed ``symbols`` and assign its ``shard`` by a pseudorandom ``key``."""

    def pack_symbols(texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts)
        return binary_array(vocabulary.symbols_of(vocabulary.ranks(tokens)), offsets)

    num_shards = settings.rounds * math.ceil(
        num_tokens / settings.rounds / settings.shard_tokens
    )
    key = xxhash64(lit(settings.seed), "doc_id", "text")
    symbols = sliced_udf(pack_symbols, "binary")(text_or_empty())
    encoded = materialize(docs.select(key, symbols).toDF("key", "symbols"))
    return _salt_duplicate_keys(encoded).withColumn("shard", pmod("key", num_shards))


def _salt_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Salt the ``key`` of duplicate rows so they are not all assigned to the same shard."""
    duplicate_keys = materialize(rows.groupBy("key").count().filter(col("count") > 1))
    if duplicate_keys.isEmpty():
        return rows
    lookup = lookup_side(duplicate_keys)
    duplicates = rows.join(lookup, "key", "semi").withColumn("copies", lit(1))
    numbered = running_totals_within_key(duplicates, "key", "copies")
    salted = numbered.select(xxhash64("key", "copies_before").alias("key"), "symbols")
    return rows.join(lookup, "key", "anti").union(materialize(salted))


def _averaged_round(
    network: Network, shards: DataFrame, learning_rate: float
) -> Network:
    """Train on each shard from the same initial weights and average the results."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = get_bytes_and_offsets(
            shard.sort_by("key")["symbols"].combine_chunks()
        )
        symbols = data.view(np.min_scalar_type(network.symbols))
        contexts = Contexts.of(symbols, offsets // symbols.itemsize, network.width)
        return pa.table(
            {
                "weights": [
                    network.trained(contexts, learning_rate, shard["shard"][0].as_py())
                ]
            }
        )

    trained = shards.groupBy("shard").applyInArrow(train_shard, "weights array<float>")
    means = (
        trained.select(posexplode("weights"))
        .groupBy("pos")
        .agg(avg("col").alias("mean"))
    )
    weights = means.toArrow().sort_by("pos")["mean"].to_numpy().astype(np.float32)
    return replace(network, weights=weights) if len(weights) else network


def _make_scoring_udf(vocabulary: Vocabulary, network: NormalisedNetwork):
    """Build a UDF that computes the parts of a text's score that don't need rare token counts.

    ``lift`` is the log10 likelihood ratio of the text's frequent tokens to unknown tokens, ``gain``
    is the additional contribution from context, and ``rare`` lists the tokens still to look up.
    """
    lifts = np.append(np.log10(1 + vocabulary.counts / _SMOOTHING), 0)

    def compute_text_stats(texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts)
        ranks = vocabulary.ranks(tokens)
        gains = network.gains(
            Contexts.of(vocabulary.symbols_of(ranks), offsets, network.width)
        )
        rare_indices = np.flatnonzero(ranks == len(vocabulary.hashes))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        fields = {
            "n_tokens": np.diff(offsets),
            "known": np.diff(offsets - rare_offsets),
            "lift": np.add.reduceat(lifts[ranks], offsets[:-1]),
            "gain": np.add.reduceat(gains, offsets[:-1]) / math.log(10),
            "rare": list_array(tokens[rare_indices], rare_offsets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_tokens long, known long, lift double, gain double, rare array<long>"
    return sliced_udf(compute_text_stats, schema)
