"""Deterministically shuffle rows into shards using a seeded Feistel permutation of global row numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cabstand.llm.expressions import bind_once
from cabstand.llm.steps import materialize
from cabstand.operators.frames import create_small_dataframe

_FEISTEL_ROUNDS = 6
# ``monotonically_increasing_id`` stores the row offset in this many low bits and the partition ID in the rest.
_ROW_OFFSET_BITS = 33


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order_by: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` column and a contiguous, zero-based ``slot`` within each shard.

    Rows are numbered by ``order_by``, permuted using ``seed``, and assigned to shards round-robin. Shard sizes
    therefore differ by at most one row, and the result is independent of input partitioning and the cluster.

    Nulls sort last. Rows that tie on all of ``order_by`` get the same set of positions in every run, but their
    order within that set is nondeterministic. Existing ``shard`` and ``slot`` columns are replaced; all other
    columns are preserved regardless of their values or size. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = {
        f"key_{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    keyed_df = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in sort_keys.items())
    )
    numbered_df, row_count = _with_row_numbers(keyed_df, list(sort_keys))
    permuted_df = numbered_df.select(
        "row",
        explode(array(feistel_permute(col("number"), row_count, seed))).alias(
            "position"
        ),
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    shard = expr(f"CAST(position % {num_shards:d} AS INT)")
    slot = expr(f"position DIV {num_shards:d}")
    return permuted_df.select(*input_cols, shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard.

    A shard may span multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def feistel_permute(index: Column, domain_size: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of the integers from 0 to ``domain_size - 1``.

    The Feistel network operates on the smallest perfect square of at least ``domain_size``. Out-of-range results
    are permuted again until they are in range (cycle walking), which takes at most one step per excess value.
    """
    radix = math.isqrt(max(domain_size - 1, 0)) + 1
    radix_col = lit(radix).cast("bigint")

    def apply_round(halves: Column, round_number: Column) -> Column:
        round_hash = pmod(
            xxhash64(lit(seed).cast("bigint"), round_number, halves.low), radix_col
        )
        return struct(
            halves.low.alias("high"),
            ((halves.high + round_hash) % radix_col).alias("low"),
        )

    def apply_network(value: Column) -> Column:
        halves = struct(
            call_function("div", value, radix_col).alias("high"),
            (value % radix_col).alias("low"),
        )
        rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
        return aggregate(
            rounds, halves, apply_round, lambda acc: acc.high * radix_col + acc.low
        )

    def cycle_walk(value: Column) -> Column:
        steps = sequence(lit(0), lit(radix * radix - domain_size))
        in_range_value = aggregate(
            steps,
            value,
            lambda acc, _: when(acc < domain_size, acc).otherwise(apply_network(acc)),
        )
        return when(value < domain_size, value).otherwise(in_range_value)

    return bind_once(apply_network(index.cast("bigint")), cycle_walk)


def _with_row_numbers(df: DataFrame, sort_keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``number`` and return the row count. Only per-partition counts are collected.

    The input partition ID is the final sort key, so rows with equal keys can still be split across ranges.
    """
    sort_cols = [asc_nulls_last(key) for key in (*sort_keys, "origin")]
    sorted_df = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed_df = materialize(
        sorted_df.select("row", monotonically_increasing_id().alias("place"))
    )
    indexed_df = indexed_df.withColumn("part", shiftright("place", _ROW_OFFSET_BITS))
    partition_counts = dict(sorted(indexed_df.groupBy("part").count().collect()))
    partition_starts = accumulate(partition_counts.values(), initial=0)
    offsets = [
        (partition_id, start - (partition_id << _ROW_OFFSET_BITS))
        for partition_id, start in zip(partition_counts, partition_starts)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, {"part": "bigint", "shift": "bigint"}
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), "part").selectExpr(
        "row", "place + shift AS number"
    )
    return numbered_df, sum(partition_counts.values())
