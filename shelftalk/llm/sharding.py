"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL expressions.

A key's shard depends only on the key and the number of shards, so no lookup table is needed. A newly added shard
takes an equal fraction of every other shard's keys, and no other key moves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.frames import column, columns_except, row_hash
from shelftalk.operators.ordering import with_row_numbers

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# A key jumps about ln(num_shards) times. The probability of reaching this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid overflow in ANSI mode."""
    multiplier_high, multiplier_low = divmod(_LCG_MULTIPLIER + (1 << 31), 1 << 32)
    multiplier_low -= 1 << 31
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + low * multiplier_high
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard of a 64-bit key, from 0 to ``num_shards - 1``. Results match other implementations."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer; got {num_shards}"
        )

    def jump(acc: Column, _step: Column) -> Column:
        jump_factor = float(1 << 31) / (F.shiftrightunsigned(acc["state"], 33) + 1)
        next_shard = F.floor((acc["shard"] + 1) * jump_factor)
        next_acc = F.struct(
            next_shard.alias("shard"), _next_lcg_state(acc["state"]).alias("state")
        )
        return F.when(next_shard < num_shards, next_acc).otherwise(acc)

    initial = F.struct(
        F.lit(0).cast("long").alias("shard"),
        _next_lcg_state(key.cast("long")).alias("state"),
    )
    steps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(steps, initial, jump)["shard"].cast("int")


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Keys are hashed as strings, so widening an id moves no rows."""
    return jump_hash(F.xxhash64(column(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based, consecutive position within the shard in key order.

    Rows with equal keys, including duplicate rows, share a shard and get adjacent slots. Null is a valid key and
    sorts first. Existing ``shard`` or ``slot`` columns are replaced, and empty input gives empty output. Slots come
    from a range-partitioned sort, so neither a shard nor a skewed key has to pass through a single task.
    """
    keyed = df.select(
        shard_for_key(key, num_shards).alias("shard"),
        column(key).alias("key"),
        row_hash(df).alias("content"),
        F.spark_partition_id().alias("origin"),
        F.struct(*columns_except(df, "shard", "slot")).alias("row"),
    )
    numbered = with_row_numbers(
        keyed, "number", keys=["shard"], order=["key", "content", "origin"]
    )
    return numbered.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows and their slots as Parquet, partitioned into ``shard=N`` directories. Fails if ``path`` exists."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``."""
    assigned = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned.filter(F.col("shard") != F.col("new_shard"))
