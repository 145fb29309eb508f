"""Sharding with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim their next
free slot round-robin, so slot counts differ by at most one, and adding or removing a shard leaves most other
assignments unchanged. Assigning a row takes one hash and one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.text import null_safe_hash, unwrap_rows, wrap_rows

TABLE_SIZE = 65_537
# The lookup table is broadcast, so its size is capped regardless of data volume.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(
    shards: int | Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard ID for each slot. ``shards`` is a shard count or a sequence of shard IDs in any order.

    Keep ``table_size`` fixed when adding or removing shards, and at least 100 times the shard count.
    """
    shard_ids = list(range(shards)) if isinstance(shards, int) else sorted(set(shards))
    if not 0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"there must be at least one shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    if table_size < 2 or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size must be a prime, which {table_size} is not")

    shard_by_slot: list = [None] * table_size
    round_robin = itertools.cycle(
        [(shard, iter_slot_preferences(shard, table_size)) for shard in shard_ids]
    )
    for shard, preferences in itertools.islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in preferences if shard_by_slot[slot] is None)
        ] = shard
    return shard_by_slot


def iter_slot_preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. A prime table size ensures any step visits every slot."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big"), table_size
    )
    step = 1 + quotient % (table_size - 1)
    return ((offset + i * step) % table_size for i in range(table_size))


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to every row.

    Assignment depends only on ``keys``, not on the text or any other non-key column. Rows with equal
    keys, including duplicates and null keys, go to the same shard. Existing ``slot`` and ``shard``
    columns are replaced; all others pass through unchanged. Empty input returns no rows.
    """
    table = pa.table(
        {
            "slot": range(table_size),
            "shard": pa.array(build_lookup_table(shards, table_size), pa.int32()),
        }
    )
    slotted_df = wrap_rows(df, slot=F.pmod(null_safe_hash(*keys), F.lit(table_size)))
    sharded_df = slotted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(table)), "slot"
    )
    return unwrap_rows(sharded_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet partitioned by ``shard``, and read it back.

    Large shards are split across multiple tasks and files. Fails if ``folder`` already exists.
    """
    sharded_df = assign_shards(df, shards, keys, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
