"""Balanced, stable sharding using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Slot counts per shard differ by at most one, and adding or removing a shard moves few rows between other shards.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blocktime.errors import JobSetupError
from blocktime.llm.documents import nest_input_columns
from blocktime.llm.tasks import create_small_dataframe
from blocktime.runtime import job_settings
from blocktime.sources.files import PARQUET_OPTIONS

DEFAULT_SLOTS = 65_537

# Bounds the size of the broadcast lookup table, which holds two integers per slot.
MAX_SLOTS = 2**21


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``num_slots`` is prime, so any step size visits each slot once."""
    name = str(shard).encode()
    offset = xxh64_intdigest(name, seed=1) % num_slots
    step = xxh64_intdigest(name, seed=2) % (num_slots - 1) + 1
    return ((offset + i * step) % num_slots for i in range(num_slots))


def build_lookup_table(
    shards: Iterable[int], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard table by assigning each shard its next preferred free slot in round-robin order.

    With 100 slots per shard, slot counts differ by at most 1%. Keep ``num_slots`` fixed when the shards change.
    """
    shards = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise JobSetupError(
            f"the number of slots must be a prime of at most {MAX_SLOTS}, not {num_slots}"
        )
    if not 1 <= len(shards) <= num_slots:
        raise JobSetupError(
            f"{num_slots} slots serve 1 to {num_slots} shards, not {len(shards)}"
        )
    slot_to_shard: list[int | None] = [None] * num_slots
    for shard, permutation in islice(
        cycle([(shard, _slot_permutation(shard, num_slots)) for shard in shards]),
        num_slots,
    ):
        slot_to_shard[
            next(slot for slot in permutation if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: Sequence[str] = ("doc_id",),
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column by hashing the ``key`` columns, and the ``shard`` that the slot maps to.

    Uses one hash and one broadcast join, with no shuffle; each assignment is independent of other rows. Rows
    with equal keys, including nulls, share a shard, so add ``text`` to the key if ids are often missing.
    All rows and columns are preserved, except that existing ``slot`` and ``shard`` columns are overwritten.
    """
    lookup_df = create_small_dataframe(
        df.sparkSession,
        enumerate(build_lookup_table(shards, num_slots)),
        "slot int, shard int",
    )
    slot = F.pmod(F.xxhash64(*key), F.lit(num_slots)).cast("int").alias("slot")
    return (
        nest_input_columns(df.drop("slot", "shard"), slot)
        .join(F.broadcast(lookup_df), "slot")
        .select("row.*", "slot", "shard")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard (``shard=N``) to a new directory at ``path``, and read it back.

    A shard that is too large for one task is split across multiple tasks and files.
    """
    with job_settings(sharded_df.sparkSession):
        sharded_df.hint("rebalance", "shard").write.options(
            **PARQUET_OPTIONS
        ).partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
