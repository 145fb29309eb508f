"""Row-level merges into a folder table. Only the affected partitions are rewritten.

The table's partition expression must depend only on the key columns, so that a key never changes partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.operators.ranking import top_n_per_group
from demandcycles.sources.folder_table import FolderTable, LoadId

# Number of loads between compactions, which drop the superseded rows left by append-based upserts.
COMPACT_EVERY = 20
# Maximum number of 64-bit words in the Bloom filter of changed keys, regardless of the key count.
FILTER_WORDS = 1 << 20


def null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    """Build a null-safe join condition on ``keys`` for DataFrames aliased ``stored`` and ``changed``."""
    return [F.col(f"stored.{key}").eqNullSafe(F.col(f"changed.{key}")) for key in keys]


def upsert(
    table: FolderTable,
    rows: DataFrame,
    keys: Sequence[str],
    changed: DataFrame | None = None,
    load: LoadId | None = None,
) -> None:
    """Replace the stored rows of every changed key with that key's ``rows``.

    ``changed`` lists the keys and defaults to ``rows``; a changed key without rows is deleted. Both
    DataFrames are read more than once, so cache or materialise them first.
    """
    table.create_if_absent(rows.schema)
    changed = (rows if changed is None else changed).select(*keys)
    affected_partitions = table.partitions_of(changed)
    table.replace(
        without_keys(table.read(affected_partitions), changed, keys).unionByName(rows),
        affected_partitions,
        load,
    )


def without_keys(
    stored: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact, null-safe anti join of ``stored`` with ``changed``. Both inputs are read twice.

    A Bloom filter lets most unchanged rows skip the shuffle. Only possible matches go through the anti join.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(stored.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 48, 56)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = changed.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    joined_df = stored.join(
        F.broadcast(bloom_df), word_index == F.col("filter_word"), "left"
    )
    may_match = F.col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    unchanged_df, candidates_df = (
        joined_df.filter(condition).drop(*bloom_df.columns)
        for condition in (~may_match, may_match)
    )
    return unchanged_df.unionByName(
        candidates_df.alias("stored").join(
            changed.alias("changed"), null_safe_join_condition(keys), "left_anti"
        )
    )


def upsert_by_appending(
    table: FolderTable, rows: DataFrame, keys: Sequence[str], load: LoadId
) -> None:
    """Upsert one row per key by appending only the changed rows, once per ``load``, with periodic compaction.

    This merge-on-read approach suits changes spread across all partitions. Read the table with :func:`read_latest_rows`.
    """
    table.append(rows.withColumn("load_number", F.lit(load.number)), load)
    if (load.number + 1) % COMPACT_EVERY == 0:
        table.replace(
            read_latest_rows(table, keys).withColumn("load_number", F.lit(load.number))
        )


def read_latest_rows(table: FolderTable, keys: Sequence[str]) -> DataFrame:
    """Read the latest row for each key from a table written by :func:`upsert_by_appending`."""
    return top_n_per_group(table.read(), keys, [F.desc("load_number")], 1).drop(
        "place", "load_number"
    )


def accumulate(
    table: FolderTable, increments_df: DataFrame, keys: Sequence[str], load: LoadId
) -> None:
    """Add every non-key column of ``increments_df`` to the stored sums, once per ``load``.

    ``increments_df`` is read twice, so cache or materialise it first.
    """
    if table.has_applied(load):
        return
    table.create_if_absent(increments_df.schema)
    affected_partitions = table.partitions_of(increments_df)
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    ]
    table.replace(
        table.read(affected_partitions)
        .unionByName(increments_df)
        .groupBy(*keys)
        .agg(*sum_exprs),
        affected_partitions,
        load,
    )
