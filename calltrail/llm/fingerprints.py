"""Bottom-k sketches of word shingles, built and compared using only Spark SQL functions.

A sketch is the k smallest distinct shingle hashes of a text, in ascending order (Broder, 1997).
It is a uniform sample of shingles that is consistent across texts, so sketches can be merged and
compared without the source texts. A sketch with fewer than k hashes is the full set and is exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from calltrail.functions.common import ColumnOrName, as_column, eval_once, null_to_empty

SKETCH_SIZE = 128

# Hashes use 63 bits so that their numeric and hex string sort orders match.
_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16

# Long texts are sketched in chunks to bound the size of the arrays being sorted.
_SHINGLES_PER_PART = 4096


def sketch(text: ColumnOrName, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Sketch a full text's lowercased words. Fewer than `shingle_size` words form one shingle."""

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_size, lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(shingle_size)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + (_SHINGLES_PER_PART - 1), last_start)
            )
            return merge(acc, transform(starts, hash_shingle), k)

        chunk_starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_PART))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    empty = array().cast("array<long>")
    return eval_once(
        regexp_extract_all(lower(null_to_empty(text)), lit(r"\S++"), 0), sketch_words
    )


def merge(left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` column per group, such as the parts of a book or the pages of a site.

    Hashes are partitioned by value and limited to k per task, so no task holds a full skewed group.
    """
    hashes_df = sketches.select(*keys, explode_outer("sketch").alias("sketch"))
    # Spark applies the rank limit both before and after the shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("_rank", rank).filter(col("_rank") <= k)
    )
    return bottom_k_df.groupBy(*keys).agg(
        sort_array(collect_list("sketch")).alias("sketch")
    )


def estimate_distinct_shingles(hashes: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the shingle set from its k-th smallest hash."""
    estimate = (k - 1) * float(_MAX_HASH) / greatest(get(hashes, k - 1), lit(1))
    return when(size(hashes) < k, size(hashes)).otherwise(estimate)


def resemblance(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets; return 1 if both are empty."""
    return _overlap_ratio(
        left, right, k, lambda n_left, n_right, n_shared: n_left + n_right - n_shared
    )


def containment(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `left` contained in `right`; return 1 if `left` is empty.

    Returns null if `left` is so much smaller that it has no hash in the range sampled by `right`.
    """
    return _overlap_ratio(left, right, k, lambda n_left, n_right, n_shared: n_left)


def to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(hashes, lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")), "")


def from_hex(text: ColumnOrName) -> Column:
    hex_hashes = regexp_extract_all(text, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda h: conv(h, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Add the sketch of each full text as `output_col`, replacing any column of that name.

    Null texts and texts with no words get an empty sketch; identical texts get identical sketches.
    All rows (including duplicates) and other columns are preserved. Empty input returns no rows.
    """
    return docs.withColumn(output_col, sketch(text_col, k))


def _overlap_ratio(
    left: ColumnOrName, right: ColumnOrName, k: int, denominator: Callable[..., Column]
) -> Column:
    """Divide the intersection size by `denominator`, within the hash range both sketches cover."""
    left, right = as_column(left), as_column(right)
    cutoff = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    sample_sizes = [
        size(F.filter(side, lambda h: h <= cutoff)) for side in (left, right)
    ]
    ratio = eval_once(
        size(array_intersect(left, right)),
        lambda n_shared: try_divide(n_shared, denominator(*sample_sizes, n_shared)),
    )
    return when(denominator(size(left), size(right), lit(0)) == 0, 1.0).otherwise(ratio)
