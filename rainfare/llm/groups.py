"""Per-key aggregates and membership filters that tolerate heavily skewed keys."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.arrays import build_list_array

_MAX_FILTER_WORDS = 2**21


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add aggregates over all rows with the same non-null ``key``, like a window over that key.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its argument. Keys are salted
    on ``salt_by`` into as many buckets as there are shuffle partitions, so a task handles only one
    bucket of a group, or one partial aggregate per bucket. ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    partial_aggs = [agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggs.items()
    }
    totals = salted.groupBy(key, "salt").agg(*partial_aggs).withColumns(final_aggs)
    return salted.join(totals, [key, "salt"]).drop("salt")


def build_key_filter(keys: DataFrame) -> Callable[..., Column]:
    """Build a shuffle-free predicate that tests whether columns might match a row of ``keys``.

    This is a single-hash Bloom filter of at most 16 MB. It has no false negatives and a false
    positive rate of about 1 in 60, which rises beyond two million keys. ``keys`` is read twice.
    """
    num_words = min(keys.count() + 1, _MAX_FILTER_WORDS)

    def locate_bit(*columns: Column | str) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(*columns), F.lit(64 * num_words)).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
        return F.shiftright(bit_index, 6), mask

    word_index, mask = locate_bit(*keys.columns)
    set_bits = (
        keys.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    bitmap = keys.sparkSession.createDataFrame(
        pa.table({"words": build_list_array(words, [0, num_words])})
    )

    def might_contain(*columns: Column | str) -> Column:
        word_index, mask = locate_bit(*columns)
        return F.get(bitmap.scalar(), word_index).bitwiseAND(mask) != 0

    return might_contain
