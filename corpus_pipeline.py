"""Convert raw documents into packed training sequences.

Each stage's output is materialized as Parquet in shared storage and read back by the next, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.llm.jaccard_join import JaccardJoin
from blocktime.llm.language_id import fit_language_model, filter_by_language
from blocktime.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from blocktime.llm.queries import SHARDS, read_documents
from blocktime.llm.secret_scan import fit_secret_model, redact_secrets
from blocktime.llm.sharding import DEFAULT_SLOTS, assign_shards, write_shards
from blocktime.runtime import APPLICATION_SETTINGS, staged
from blocktime.sources import storage

# Small row groups let a stage use every core, even if only a few tasks wrote its input.
_ROW_GROUP_BYTES = 2 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that match no known language.

    Texts with no letters, including null and empty texts, are dropped. Missing ``lang`` values are filled in.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact or near duplicates. Blank texts are not grouped."""
    return JaccardJoin(docs).one_of_each_class()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``. No rows are dropped; null texts stay null."""
    return redact_secrets(docs, fit_secret_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs and position in a 2,048-token sequence. Null texts are treated as empty."""
    packed_df = pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("token_bytes")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_bytes",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a dataset directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), _ROW_GROUP_BYTES)
    return docs


def write_training_shards(
    spark: SparkSession, data_dir: str, output_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Run the pipeline and write the assembled sequences as ``shard=N`` partitions under a new ``output_dir``.

    Unlike the result of :func:`run`, shards persist after the application exits. Arguments are validated first.
    """
    if not 1 <= num_shards <= DEFAULT_SLOTS:
        raise JobSetupError(
            f"the number of shards must lie between 1 and {DEFAULT_SLOTS}"
        )
    if storage.exists(spark, output_dir):
        raise JobSetupError(f"{output_dir} already exists")
    sequences_df = assemble_sequences(run(spark, data_dir))
    return write_shards(
        assign_shards(sequences_df, range(num_shards), key=["sequence_id"]), output_dir
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--shards",
        type=int,
        default=SHARDS,
        help="how many shards to write (default: %(default)s)",
    )
    args = parser.parse_args(argv)
    spark = (
        spark
        or SparkSession.builder.appName("corpus-pipeline")
        .config(map=APPLICATION_SETTINGS)
        .getOrCreate()
    )
    try:
        written_df = write_training_shards(
            spark, args.data_dir, args.output, args.shards
        )
    except JobSetupError as error:
        parser.error(str(error))
    print(f"wrote {written_df.count()} sequences to {args.output}")


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("blocktime").setLevel(logging.INFO)
    main()
