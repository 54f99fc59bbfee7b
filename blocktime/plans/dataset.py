"""Access to a dataset folder (one Parquet table per input) and a temporary workspace for running jobs on it."""

import atexit
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blocktime import schemas
from blocktime.config import StreamOptions, Tables, Until
from blocktime.operators.airports import airport_locations
from blocktime.operators.correction import assess_flights, corrected_flights
from blocktime.operators.zones import ZoneLookup
from blocktime.runtime import scratch_folder
from blocktime.sources.bus import FileBus
from blocktime.sources.files import write_deliveries, write_lines
from blocktime.sources.layouts import Layout
from blocktime.sources.tables import create_table, read_table

TABLES = {
    "flights": schemas.RAW_FLIGHT,
    "stored_events": schemas.EVENT,
    "feed_messages": schemas.MESSAGE,
    "flight_lines": {"file_name": "string", "line_text": "string"},
    "airport_lines": {"line_text": "string"},
    "location_lines": {"line_text": "string"},
    "zone_polygons": schemas.ZONE_POLYGON,
    "zone_offsets": schemas.ZONE_OFFSET,
}


class Dataset:
    """Reader for the input tables in ``TABLES``, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table_name(self, name: str) -> str:
        """Return a path-based table identifier that lets a job read the Parquet data in place."""
        return f"parquet.`{self.path(name)}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(TABLES[name])).parquet(
            self.path(name)
        )

    def bus(self) -> FileBus:
        """Return a bus over the recorded messages. A streaming source needs a glob pattern to read a single file."""
        return FileBus(f"{self.folder}/{{feed_messages.parquet}}")

    def zones(self) -> ZoneLookup:
        locations = airport_locations(
            self.read("airport_lines"), self.read("zone_polygons")
        )
        return ZoneLookup.build(locations, self.read("zone_offsets"))

    def assessed_flights(self) -> DataFrame:
        return assess_flights(self.read("flights"), self.zones())

    def corrected_flights(self) -> DataFrame:
        return corrected_flights(self.assessed_flights())


class Workspace:
    """A temporary folder and database in shared storage, both kept for the lifetime of the application."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.root = scratch_folder(spark, "workspace")

    @cached_property
    def database(self) -> str:
        name = self.root.rpartition("/")[2].replace("-", "_")
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION :location",
            {"location": self.path("tables")},
        )
        atexit.register(self._drop_database)
        return name

    def _drop_database(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, layout: Layout) -> str:
        """Create an empty table and return its qualified name."""
        create_table(self.spark, f"{self.database}.{name}", layout)
        return f"{self.database}.{name}"

    def tables(self, **targets: Layout) -> Tables:
        """Build a job's table config from the dataset's inputs, creating a target table for each given role."""
        inputs = {
            name: self.data.table_name(name)
            for name in ("flights", "zone_polygons", "zone_offsets")
        }
        return Tables(
            **inputs
            | {role: self.table(role, layout) for role, layout in targets.items()}
        )

    def rows(self, table: str) -> DataFrame:
        """Read a job's output table, dropping the columns used only for partitioning."""
        return read_table(self.spark, table).drop("batch_id", "window_date", "hour")

    def text_file(self, name: str) -> str:
        """Export a table of lines as text and return the output path."""
        write_lines(self.data.read(name), self.path(name))
        return self.path(name)

    def delivery_folder(self) -> str:
        """Export ``flight_lines`` as delivery files and return their folder. Lines end in ``PADDED_LINE_FEED``."""
        write_deliveries(self.data.read("flight_lines"), self.path("deliveries"))
        return self.path("deliveries")

    def replay(self, **overrides) -> StreamOptions:
        """Return streaming options that replay all recorded input without treating any message as late."""
        defaults = {
            "checkpoint": self.path("checkpoint"),
            "until": Until.DRAINED,
            "allowed_lateness": None,
            "state_partitions": self.spark.sparkContext.defaultParallelism,
        }
        return StreamOptions(**defaults | overrides)
