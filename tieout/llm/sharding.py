"""Sharding by Maglev consistent hashing. No Python runs on executors.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
are assigned their preferred free slot in round-robin order (Eisenbud et al., "Maglev: A Fast and
Reliable Software Network Load Balancer", 2016). Slot counts differ by at most one between shards,
and few rows move between the other shards when one is added or removed.
"""

import math
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

ShardSpec = int | Iterable[int]
SortOrder = Sequence[Column | str]

TABLE_SIZE = 65_537
_MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(shards: ShardSpec, table_size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. `shards` is a shard count or an iterable of shard ids.

    With 100 slots per shard, imbalance is within 1%. Keep `table_size` fixed when the shards change.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) < table_size <= _MAX_TABLE_SIZE:
        raise ValueError(
            f"Need a shard, and more slots than shards up to {_MAX_TABLE_SIZE}"
        )
    if any(
        table_size % divisor == 0 for divisor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            "The table size must be prime, so that every preference order is complete"
        )

    next_slots = [
        xxhash.xxh64_intdigest(str(shard), 0) % table_size for shard in shard_ids
    ]
    skips = [
        xxhash.xxh64_intdigest(str(shard), 1) % (table_size - 1) + 1
        for shard in shard_ids
    ]
    table = [None] * table_size
    for n_filled in range(table_size):
        shard_idx = n_filled % len(shard_ids)
        while table[next_slots[shard_idx]] is not None:
            next_slots[shard_idx] = (
                next_slots[shard_idx] + skips[shard_idx]
            ) % table_size
        table[next_slots[shard_idx]] = shard_ids[shard_idx]
    return table


def assign_shards(
    rows: DataFrame,
    shards: ShardSpec,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `shard` by joining the hashed `keys` to the broadcast lookup table, without a shuffle.

    Every row is assigned, regardless of its text. Rows with equal keys share a shard, including null
    keys. An existing `shard` column is replaced, other columns pass through, and empty input returns
    no rows.
    """
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    lookup_df = rows.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot.cast("array<int>")).alias("slot", "shard")
    )
    slot = pmod(xxhash64(*keys), lit(table_size)).cast("int")
    hashed_df = rows.select(struct("*").alias("row"), slot.alias("slot"))
    with_shard = col("row").withField("shard", col("shard")).alias("row")
    return (
        hashed_df.join(broadcast(lookup_df), "slot").select(with_shard).select("row.*")
    )


def group_by_shard(sharded_df: DataFrame, order: SortOrder = ()) -> DataFrame:
    """Partition rows by shard and sort each shard by `order`, breaking ties arbitrarily.

    A shard that is too large for one task is split into partitions that are sorted independently.
    """
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", *order)


def write_shards(
    rows: DataFrame,
    output_dir: str,
    shards: ShardSpec,
    order: SortOrder = (),
    **options,
) -> DataFrame:
    """Write the rows to `shard=<id>` partitions in a new directory, and read them back.

    Each file is sorted by `order`; sorting by a source mix's slot preserves its schedule. `options`
    are passed to `assign_shards`. Empty shards get no directory.
    """
    sharded_df = assign_shards(rows, shards, **options)
    group_by_shard(sharded_df, order).write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
