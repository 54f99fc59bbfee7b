"""Tests for shard lookup table balance and stability, and for writing sharded output."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from blocktime.errors import JobSetupError
from blocktime.llm import queries
from blocktime.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, get_query_plan


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (64, DEFAULT_SLOTS)]
)
def test_slots_are_balanced_across_shards(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )
    assert build_lookup_table(reversed(range(50))) == before


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 1000), (4, 1), (0, 7), (8, 7), (4, 2**31 - 1)]
)
def test_rejects_lookup_table_that_cannot_be_populated_or_broadcast(shards, slots):
    with pytest.raises(JobSetupError):
        build_lookup_table(range(shards), slots)


def test_writes_each_document_once_to_its_assigned_shard(spark, corpus_dir, capsys):
    lookup_table = build_lookup_table(range(queries.SHARDS))
    docs = queries.read_documents(spark, corpus_dir)
    output_rows = values(
        queries.document_shards(spark, corpus_dir), "doc_id", "slot", "shard"
    )
    assert sorted(row[0] for row in output_rows) == sorted(values(docs, "doc_id"))
    assert all(lookup_table[slot] == shard for _, slot, shard in output_rows)
    assert "Exchange hash" not in get_query_plan(assign_shards(docs, range(4)), capsys)


def test_preserves_edge_case_rows_and_colocates_equal_keys(odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, range(5))
    output_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(values(output_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)
    assert len(set(values(output_df, "doc_id", "shard"))) == len(dict(EDGE_CASE_ROWS))
    assert set(values(output_df, "row")) == {"my row"}
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))


def test_empty_input_writes_no_shards(no_docs, tmp_path):
    assert write_shards(
        assign_shards(no_docs, range(3)), str(tmp_path / "shards")
    ).isEmpty()
