"""Remove lines that many documents share, such as banners and licence notices.

Line hashes are range-partitioned and sorted by document and position, so the first row for each
hash identifies the document that keeps the line. The partition bounds include the document key,
which spreads very common lines across tasks to avoid skew. The result is one small bitmap per
document, so no text is shuffled while finding duplicates. Everything runs in the JVM.

A *keep bitmap* maps ``n`` to a 64-bit word whose bit ``i`` is set if line ``64 * n + i`` is kept.
Words with all bits set are omitted, and a document that keeps every line has no bitmap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    get,
    lag,
    length,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from epilake.llm.columns import (
    WHITESPACE,
    document_key,
    lower_ascii,
    evaluate_once,
    unique_column_name,
)
from epilake.llm.ranges import repartition_by_slice, assign_range_slices
from epilake.runtime import materialize

_WORD_BITS = 64
# Each line key is represented by two independent 64-bit hashes.
_HASH_COLUMNS = ["hash", "second_hash"]


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the lines that `build_keep_bitmaps` marks as duplicates from ``docs``.

    All rows and all other columns are preserved, regardless of column name. Null texts stay null,
    and a text with every line removed becomes an empty string.
    """
    bitmap_col = unique_column_name(docs, "keep")
    joined = with_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents), bitmap_col
    )
    return joined.withColumn(
        "text", apply_keep_bitmap(col("text"), col(bitmap_col))
    ).drop(bitmap_col)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the ``document`` key and ``keep`` bitmap of each document with lines to drop.

    A line's key is its trimmed, ASCII-lowercased content. If a key has at least ``min_length``
    characters and appears in at least ``min_documents`` documents, only the document with the
    largest id keeps it, including every occurrence within that document.

    Null and empty texts are unaffected, texts are never truncated, and empty input produces no
    bitmaps. Rows with the same id and text count as one document. Rows that share only an id are
    separate documents, ranked by text hash. Null ids rank lowest.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_length))
    sliced = assign_range_slices(occurrences, [*_HASH_COLUMNS, desc("document")])
    dropped_lines = _with_document_frequency(sliced).filter(
        (col("holders.count") >= min_documents)
        & (col("document") != col("holders.first"))
    )
    word_index = floor(col("line") / _WORD_BITS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("line") % _WORD_BITS)
    bitmap_words = dropped_lines.groupBy("document", word_index.alias("word")).agg(
        bitwise_not(bit_or(bit_mask)).alias("bits")
    )
    entries = sort_array(collect_list(struct("word", "bits")))
    return bitmap_words.groupBy("document").agg(map_from_entries(entries).alias("keep"))


def with_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, output_col: str = "keep"
) -> DataFrame:
    """Add each row's bitmap to ``docs`` as ``output_col``, or null if it has none."""
    entry_col = unique_column_name(docs, f"{output_col}_entry")
    # Use a shuffle hash join built on the bitmaps to avoid sorting the much larger texts.
    entries = bitmaps.select(struct("document", "keep").alias(entry_col)).hint(
        "shuffle_hash"
    )
    joined = docs.join(entries, document_key() == col(entry_col)["document"], "left")
    return joined.withColumn(output_col, col(entry_col)["keep"]).drop(entry_col)


def lines(text: Column) -> Column:
    """Split ``text`` into lines. An empty text or a trailing newline yields one empty line."""
    return split(text, "\n")


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` that ``bitmap`` keeps, joined by newlines."""

    def filter_lines(bitmap_words: Column) -> Column:
        def should_keep(_: Column, line_index: Column) -> Column:
            word = get(bitmap_words, floor(line_index / _WORD_BITS).cast("int"))
            return word.isNull() | (bit_get(word, line_index % _WORD_BITS) == 1)

        return F.filter(lines(text), should_keep)

    # Spark map lookups are linear scans, so convert the bitmap to an array first.
    word_indices = sequence(lit(0), array_max(map_keys(bitmap)))
    kept_lines = evaluate_once(
        transform(word_indices, lambda n: try_element_at(bitmap, n)), filter_lines
    )
    return when(bitmap.isNull(), text).otherwise(array_join(kept_lines, "\n"))


def count_dropped_lines(bitmap: Column) -> Column:
    """Count the lines that ``bitmap`` drops."""
    zero_counts = transform(
        map_values(bitmap), lambda bits: bit_count(bitwise_not(bits))
    )
    return zeroifnull(
        aggregate(zero_counts, lit(0).cast("long"), lambda acc, n: acc + n)
    )


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the key hashes, document and line number of each line long enough to deduplicate."""
    exploded = docs.select(document_key().alias("document"), "text").select(
        "document", posexplode(lines(col("text"))).alias("line", "content")
    )
    stripped = btrim("content", lit(WHITESPACE))
    eligible_lines = exploded.filter(length(stripped) >= min_length)
    keyed_lines = eligible_lines.withColumn("key", lower_ascii(stripped))
    return keyed_lines.select(
        xxhash64("key").alias("hash"),
        xxhash64(lit(1), "key").alias("second_hash"),
        "document",
        "line",
    )


def _with_document_frequency(sliced: DataFrame) -> DataFrame:
    """Add ``holders``: the key's document frequency (``count``) and top document (``first``)."""
    key_window = Window.partitionBy("slice", *_HASH_COLUMNS).orderBy(
        desc("document"), "line"
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~lag("document").over(key_window).eqNullSafe(col("document"))
    slice_stats = struct(
        count_if("opens_document").over(full_window).alias("count"),
        first("document").over(full_window).alias("first"),
    )
    return (
        repartition_by_slice(sliced)
        .withColumn("opens_document", is_new_document)
        .withColumn("in_slice", slice_stats)
        .join(broadcast(_boundary_document_frequencies(sliced)), _HASH_COLUMNS, "left")
        .withColumn("holders", coalesce("across_slices", "in_slice"))
    )


def _boundary_document_frequencies(sliced: DataFrame) -> DataFrame:
    """Compute ``holders`` for keys that may span slice boundaries (at most two keys per slice)."""
    bounds = sliced.groupBy("slice").agg(
        array(F.min("hash"), F.max("hash")).alias("ends")
    )
    boundary_rows = sliced.join(
        broadcast(bounds.select(explode("ends").alias("hash"))), "hash", "semi"
    )
    key_stats = struct(count("*").alias("count"), F.max("document").alias("first"))
    documents = boundary_rows.select(*_HASH_COLUMNS, "document").distinct()
    return documents.groupBy(*_HASH_COLUMNS).agg(key_stats.alias("across_slices"))
