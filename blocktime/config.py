"""Job configuration."""

from dataclasses import dataclass, fields
from datetime import timedelta
from enum import StrEnum

from blocktime.errors import JobSetupError
from blocktime.operators.airports import DEFAULT_COUNTRY
from blocktime.operators.sampling import DEFAULT_SEED
from blocktime.sources.bus import Bus


@dataclass(frozen=True)
class Tables:
    """Table names. An input can also be a Parquet path, written as ``parquet.`/some/path```."""

    flights: str = "flights"
    zone_polygons: str = "zone_polygons"
    zone_offsets: str = "zone_offsets"
    corrected: str = "corrected_flights"
    events: str = "flight_events"
    rejected_flights: str = "rejected_flights"
    rejected_lines: str = "rejected_lines"
    archive: str = "event_archive"
    dead_letters: str = "dead_letters"
    delays: str = "airport_delays"

    def in_database(self, database: str) -> "Tables":
        """Return a copy with every unqualified table name prefixed with ``database``."""
        table_names = {field.name: getattr(self, field.name) for field in fields(self)}
        return Tables(
            **{
                role: name if "." in name else f"{database}.{name}"
                for role, name in table_names.items()
            }
        )


class Until(StrEnum):
    """When a streaming job terminates.

    ``STOPPED``: run continuously until stopped. ``CAUGHT_UP``: process the available input and leave open
    windows for the next run. ``DRAINED``: process the available input, treat it as complete, and finalize
    every window.
    """

    STOPPED = "stopped"
    CAUGHT_UP = "caught-up"
    DRAINED = "drained"


@dataclass(frozen=True)
class StreamOptions:
    """Execution and late-data settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. No other job may use it.
        until: When the job terminates.
        interval: Micro-batch trigger interval when running continuously.
        allowed_lateness: How long a window stays open after its end, measured in bus time. If None, no
            message is considered late and windows close only when the job is drained.
        idle_timeout: How far an idle or slow channel may hold back the watermark. None means no limit.
        heartbeat: Use wall-clock time in place of bus time, so that windows close within
            ``idle_timeout`` even if every channel is idle. Use only with a bus that carries live traffic.
        strict: Fail on input that would otherwise be quarantined or skipped.
        parsing_tasks: Repartition each micro-batch into this many tasks before parsing payloads. Only useful
            if the bus delivers fewer files or partitions at a time than there are cores.
        state_partitions: Number of state store partitions; defaults to ``spark.sql.shuffle.partitions``.
            Fixed once the checkpoint is created.
    """

    checkpoint: str
    until: Until = Until.STOPPED
    interval: timedelta = timedelta(minutes=1)
    allowed_lateness: timedelta | None = timedelta(0)
    idle_timeout: timedelta | None = None
    heartbeat: bool = False
    strict: bool = False
    parsing_tasks: int | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise JobSetupError("a streaming job needs a checkpoint folder")
        if any(
            duration is not None and duration < timedelta(0)
            for duration in (self.allowed_lateness, self.idle_timeout)
        ):
            raise JobSetupError("allowed_lateness and idle_timeout cannot be negative")
        if self.heartbeat and (
            self.idle_timeout is None or self.allowed_lateness is None
        ):
            raise JobSetupError(
                "a heartbeat needs an idle_timeout and an allowed_lateness"
            )


class Mode(StrEnum):
    BATCH = "batch"
    STREAMING = "streaming"


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the correction job (batch mode) and the delay job (streaming mode).

    Attributes:
        mode: Which of the two jobs to run.
        tables: Input and output tables. Output tables must already exist.
        airport_master: Batch: the airport master CSV. Time zones are looked up in ``tables.zone_polygons``.
        location_csv: Batch: ``id,latitude,longitude,zone`` files to use instead of the airport master.
        country: Batch: the string used to filter airport master lines.
        json_export: Batch: the output directory for the corrected flights as JSON lines.
        sample_rate: Batch: the fraction of flights to sample for a trial run. None disables sampling.
        seed: Batch: the random seed for sampling.
        strict: Batch: fail before overwriting any output if a flight is invalid.
        bus: Streaming: the message bus to read from.
        stream: Streaming: checkpoint, trigger and late-data settings.
    """

    mode: Mode = Mode.BATCH
    tables: Tables = Tables()
    airport_master: str | None = None
    location_csv: str | None = None
    country: str = DEFAULT_COUNTRY
    json_export: str | None = None
    sample_rate: float | None = None
    seed: int = DEFAULT_SEED
    strict: bool = False
    bus: Bus | None = None
    stream: StreamOptions | None = None
