"""Queries that run each operator with production parameters on a dataset's ``documents`` or ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.llm import bpe, secret_scan
from blocktime.llm.jaccard_join import JaccardJoin
from blocktime.llm.language_id import fit_language_model, identify_languages
from blocktime.llm.licenses import scan_licenses
from blocktime.llm.multi_index import MultiIndex
from blocktime.llm.packing import tokenize_into_pieces, pack_pieces
from blocktime.llm.pivot_index import PivotIndex, quantise
from blocktime.llm.sharding import assign_shards, write_shards
from blocktime.llm.token_counts import SENTENCE_END, count_tokens, split_into_sections
from blocktime.runtime import scratch_folder

SHARDS = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and return the slot, shard and text checksum of each written document."""
    sharded_df = assign_shards(read_documents(spark, data_dir), range(SHARDS))
    written_df = write_shards(
        sharded_df, f"{scratch_folder(spark, 'shards')}/documents"
    )
    return written_df.select(
        "doc_id", "slot", "shard", F.crc32("text").alias("text_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        "token_ids",
    )
    return (
        bpe.decode(encoded_df)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using the multi-index."""
    vectors_df = read_embeddings(spark, data_dir)
    return MultiIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token that spans a boundary is assigned to the sentence it overlaps most."""
    return count_tokens(
        read_documents(spark, data_dir), split_into_sections(SENTENCE_END, "sentence")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as ``held_out``."""
    docs_df = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predicted_df = identify_languages(
        docs_df.select("doc_id", "text"), fit_language_model(docs_df.filter(fold != 0))
    )
    return predicted_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passage and its coverage of the notice."""
    return scan_licenses(read_documents(spark, data_dir))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, after quantising to steps of 1/256."""
    vectors_df = read_embeddings(spark, data_dir).withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of the rule spans, and all spans (rule and model)."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs_df = read_documents(spark, data_dir)
    return secret_scan.find_secrets(
        docs_df, secret_scan.fit_secret_model(docs_df)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule)).cast("bigint").alias(f"n_{rule}")
            for rule in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )
