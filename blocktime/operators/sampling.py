"""Reproducible random sampling."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError

DEFAULT_SEED = 0
_SAMPLE_HASH_BITS = 53


def sample_rows(
    df: DataFrame, rate: float | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently, including duplicates, with probability ``rate``.

    All rows are returned if ``rate`` is ``None`` or at least 1.

    Parquet rows are selected by hashing the seed, column values, file name and row index. This needs no
    shuffle and is deterministic across clusters, split sizes and task retries. Other sources fall back to
    ``DataFrame.sample``, which is reproducible given the same partitioning.
    """
    if rate is None or rate >= 1:
        return df
    if not rate >= 0:
        raise JobSetupError(f"the sample rate must be 0 or more, not {rate}")
    try:
        metadata = df.metadataColumn("_metadata")
        row_hash = F.xxhash64(
            F.lit(seed), metadata["file_name"], *df.columns, metadata["row_index"]
        )
        truncated_hash = F.shiftrightunsigned(row_hash, 64 - _SAMPLE_HASH_BITS)
        return df.filter(truncated_hash < int(rate * 2**_SAMPLE_HASH_BITS))
    except AnalysisException:
        return df.sample(fraction=float(rate), seed=seed)
