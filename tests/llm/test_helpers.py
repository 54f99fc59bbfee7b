"""Test the shared operator helpers for rebatching, grouping and bounded sampling."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm.tasks import (
    map_batches,
    create_small_dataframe,
    split_batches_by_text_size,
    rebatch_by_group,
)
from blocktime.llm.training_samples import sample_per_label
from blocktime.runtime import staged
from tests.builders import values


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 15), st.integers(1, 400))
def test_rebatching_never_splits_groups(group_sizes, batch_size, target_bytes):
    positions = [position for size in group_sizes for position in range(size)]
    batches = (
        pa.record_batch({"place": positions[i : i + batch_size]})
        for i in range(0, len(positions), batch_size)
    )
    rebatched = rebatch_by_group(
        batches, lambda table: table["place"].to_numpy() == 0, target_bytes
    )
    groups = [
        table["place"][start:end].to_pylist()
        for table, bounds in rebatched
        for start, end in pairwise(bounds)
    ]
    assert groups == [list(range(size)) for size in group_sizes]


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30)), st.integers(1, 100))
def test_slices_preserve_texts_and_exceed_limit_by_at_most_one_text(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        part["text"].to_pylist()
        for part in split_batches_by_text_size(iter([batch]), max_bytes)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(part[:-1]).encode()) <= max_bytes for part in slices
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    df = spark.range(3_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes = map_batches(
        df,
        lambda batches: (([len(batch)], [batch.nbytes]) for batch in batches),
        "n long, size long",
    )
    row_counts, sizes = zip(*values(staged(sizes), "n", "size"))
    assert sum(row_counts) == 3_000 and max(sizes) < 6 << 20


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    rows = [("many", str(number)) for number in range(5000)] + [
        ("few", "a"),
        ("few", "b"),
        ("one", "c"),
    ]

    def collect_sample(input_rows: list[tuple], num_partitions: int) -> list[tuple]:
        df = create_small_dataframe(
            spark, input_rows, "lang string, text string"
        ).repartition(num_partitions)
        labels, sample_df = sample_per_label(df, per_label=10, max_labels=2)
        assert labels == ["few", "many"]
        return sorted(values(sample_df, "label", "place", "value"))

    sample = collect_sample(rows, 1)
    assert Counter(row[0] for row in sample) == {"many": 10, "few": 2}
    assert collect_sample(rows[::-1] + rows[-1:] * 9000, 7) == sample
