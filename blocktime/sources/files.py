"""Folders of files: the airport master, location CSVs, delivered flights and the JSON export."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blocktime.errors import JobSetupError
from blocktime.schemas import AIRPORT_LOCATION
from blocktime.sources import storage

# Zstd halves the payload size compared with Snappy. Payloads gain nothing from dictionary encoding or min/max stats.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#event_data": "false",
    "parquet.column.statistics.enabled#event_data": "false",
}

# JSON lines repeat their keys, so they compress well. Gzip is not splittable, so cap each file at a
# size that a single task can read.
COMPRESSED_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}

_SUFFIXES = {"text": "txt"}

# A carriage return is valid whitespace in JSON, so split lines on line feeds only.
LINE_FEED = "\n"

# A whitespace-only separator ending in a line feed. It is safe after any JSON line and allows embedded line feeds.
PADDED_LINE_FEED = " \t\t \r \t\n"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The partition folder name that Spark uses for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or a folder of text files, into the column ``line_text``."""
    return spark.read.text(path).select(F.col("value").alias("line_text"))


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _relative_path(spark: SparkSession, folder: str, path_column: str) -> Column:
    """Return the path in ``path_column`` relative to ``folder``."""
    depth = storage.qualify_path(spark, folder).count("/")
    return F.split(
        F.regexp_replace(path_column, r"\A(\w+:)///", "$1/"), "/", depth + 2
    )[depth + 1]


def _read_delivered_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    path = _url_decode(_relative_path(spark, folder, "_metadata.file_path"))
    partition_value = F.replace(
        _url_decode(F.regexp_extract(path, r"\Afile_name=([^/]*)", 1)),
        F.lit(_HIVE_DEFAULT_PARTITION),
    )
    file_name = F.when(path.startswith("file_name="), partition_value).otherwise(path)
    return (
        reader.text(folder, recursiveFileLookup=True)
        .select(file_name, "value")
        .toDF("file_name", "line_text")
    )


def read_deliveries(
    spark: SparkSession, folder: str, line_end: str = LINE_FEED
) -> DataFrame:
    """Read all files under a folder recursively, returning ``file_name`` and ``line_text`` for each line.

    ``file_name`` is the path relative to the folder. A large file may arrive as part files in ``file_name=NAME``.
    A byte-order mark (BOM) at the start of a file is stripped.
    """
    return _read_delivered_lines(spark, spark.read.option("lineSep", line_end), folder)


def watch_deliveries(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_end: str = LINE_FEED,
) -> DataFrame:
    """Streaming version of :func:`read_deliveries` that reads each file once, as it arrives."""
    limit_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _read_delivered_lines(
        spark, spark.readStream.options(lineSep=line_end, **limit_options), folder
    )


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Write rows to a new folder so that they round-trip through :func:`read_deliveries` with ``PADDED_LINE_FEED``.

    If a file's first line starts with a BOM, an extra BOM is prepended, because the reader strips the first one.
    """
    line = F.col("line_text")
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    is_first_line = (
        F.row_number().over(Window.partitionBy("file_name").orderBy(line)) == 1
    )
    escaped_line = F.when(
        is_first_line, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    output_df = lines.filter(~has_bom).unionByName(
        lines.filter(has_bom).withColumn("line_text", escaped_line)
    )
    output_df.write.partitionBy("file_name").text(folder, lineSep=PADDED_LINE_FEED)


def require_replaceable(
    spark: SparkSession, folder: str, file_format: str, partition: str | None = None
) -> None:
    """Raise if the folder holds anything but previous output of this kind, to guard against a mistyped path."""
    if not storage.exists(spark, folder):
        return
    partition_pattern = f"{partition}=[^/]*/" if partition else ""
    output_pattern = rf"\A{partition_pattern}part-[^/]*\.{_SUFFIXES.get(file_format, file_format)}[^/]*\z"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    if (
        unexpected := files.select("path")
        .filter(~_relative_path(spark, folder, "path").rlike(output_pattern))
        .first()
    ):
        raise JobSetupError(
            f"{folder} is left alone, because {unexpected.path} is not from an earlier run"
        )


def replacing_folder(
    spark: SparkSession, folder: str, file_format: str, partition: str | None = None
) -> AbstractContextManager[str]:
    """Validate the folder with :func:`require_replaceable`, then return :func:`storage.replacement` for it."""
    require_replaceable(spark, folder, file_format, partition)
    return storage.replacement(spark, folder)


def write_lines(lines: DataFrame, folder: str, **options: str) -> None:
    """Write a single text column as sharded files, replacing any previous output."""
    with replacing_folder(lines.sparkSession, folder, "text") as staging_path:
        lines.write.options(**options).text(staging_path)


def write_locations(locations: DataFrame, folder: str) -> None:
    """Write headerless ``id,latitude,longitude,zone`` files. A null zone is an empty field."""
    with replacing_folder(locations.sparkSession, folder, "csv") as staging_path:
        writer = locations.select(*AIRPORT_LOCATION).write
        writer.csv(
            staging_path,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
