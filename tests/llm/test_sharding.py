import zlib
from collections import Counter

import numpy as np
import pytest

from demandcycles.llm import queries
from demandcycles.llm.sharding import (
    assign_shards,
    build_lookup_table,
    iter_slot_preferences,
    write_shards,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    in_order,
    make_edge_case_documents,
    load_sample_rows,
)
from tests.support import get_data_dir, collect_sorted_rows


def test_lookup_table_assigns_preferred_free_slots_round_robin():
    shard_by_slot = {}
    for shard in ([2, 5, 9] * 5)[:13]:
        shard_by_slot[
            next(
                slot
                for slot in iter_slot_preferences(shard, 13)
                if slot not in shard_by_slot
            )
        ] = shard
    assert build_lookup_table([9, 2, 5, 2], 13) == [
        shard_by_slot[slot] for slot in range(13)
    ]


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = np.array(build_lookup_table(64))
    after = np.array(build_lookup_table([shard for shard in range(64) if shard != 7]))
    assert set(Counter(before).values()) == {1024, 1025}
    assert (before != after)[before != 7].mean() < 0.01


@pytest.mark.parametrize(
    ("shards", "table_size"), [(0, 13), (14, 13), (2, 15), (1, 1), (2, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, table_size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, table_size)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_write_shards_preserves_rows_and_colocates_equal_keys(spark, tmp_path, rows):
    stored_df = write_shards(
        documents(spark, rows).withColumnRenamed("lang", "shard"),
        f"{tmp_path}/shards",
        5,
        table_size=101,
    )
    assert collect_sorted_rows(stored_df, "doc_id", "text", "key") == in_order(
        (*row[:2], "theirs") for row in rows
    )
    assignments = set(collect_sorted_rows(stored_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len({row[0] for row in rows})
    assert all(
        shard == build_lookup_table(5, 101)[slot] for _, slot, shard in assignments
    )


def test_assign_shards_does_not_shuffle(spark, capsys):
    assert_preserves_columns(assign_shards(documents(spark, []), 4), "slot", "shard")
    assign_shards(spark.range(10**9), 4, ["id"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_documents_round_trip_through_shards(spark):
    actual = collect_sorted_rows(
        queries.document_shards(spark, get_data_dir("sf0.001"))
    )
    expected = sorted(
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in load_sample_rows("documents")
    )
    assert [(row[0], row[3]) for row in actual] == expected and len(
        {row[2] for row in actual}
    ) > 50
