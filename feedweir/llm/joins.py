"""Joins that use a Bloom filter to avoid shuffling unmatched rows.

Most steps compute results for a small subset of a corpus and then join them back to the documents.
A blocked Bloom filter of the join keys is broadcast, and only the rows that pass it enter the join.
The filter is capped at 2**20 64-bit words. Beyond a few tens of millions of keys it saturates and
the join degrades to a regular join; the result is exact either way.

The lookup table is read more than once and should be materialized. It grows with the corpus, so it
is never broadcast itself: a sort-merge join is used at every size, and Spark handles skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.llm.expressions import unused_column_name

_FILTER_WORDS = 1 << 20


def _bloom_word_index(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))


def _bloom_bit_mask(key: Column) -> Column:
    # Shift distances are taken modulo 64, so each bit position uses six high bits of the hash.
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(F.xxhash64(key), shift).cast("int"),
        )
        for shift in (52, 58)
    )
    return first_bit.bitwiseOR(second_bit)


def _split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches of the single-column `keys_df`."""
    word_col = unused_column_name(df, "word")
    bits_col = unused_column_name(df, "bits")
    lookup_key = F.col(keys_df.columns[0])
    key = key.try_cast(keys_df.schema[0].dataType)
    bloom_filter = keys_df.groupBy(_bloom_word_index(lookup_key).alias(word_col)).agg(
        F.bit_or(_bloom_bit_mask(lookup_key)).alias(bits_col)
    )
    might_contain = (_bloom_word_index(key) == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(_bloom_bit_mask(key)) == _bloom_bit_mask(key)
    )
    bloom_filter = F.broadcast(bloom_filter)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def inner_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join `df` and `table` on the column `key`, prefiltering `df` with a Bloom filter."""
    candidates, _ = _split_by_bloom_filter(df, F.col(key), table.select(key))
    return candidates.join(table.hint("merge"), key)


def inner_join_deduplicated(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Like `inner_join`, but deduplicate `df` on `key`. Rows sharing a key should be identical."""
    candidates, _ = _split_by_bloom_filter(df, F.col(key), table.select(key))
    return candidates.dropDuplicates([key]).join(table.hint("merge"), key)


def add_lookup_column(
    df: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Look up each row's `key` in `table` and add the value as column `name`, null if unmatched.

    `table` must have two columns: a unique key and its value.
    """
    key_col = unused_column_name(df, "key")
    table = table.toDF(key_col, name)
    candidates, unmatched = _split_by_bloom_filter(df, key, table.select(key_col))
    joined = candidates.join(table.hint("merge"), key == F.col(key_col), "left").drop(
        key_col
    )
    return joined.union(unmatched.withColumn(name, F.lit(None)))
