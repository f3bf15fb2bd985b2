"""Pipeline run parameters. No job reads the wall clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

DAILY_RUN_TIME = time(6, 0)


@dataclass(frozen=True)
class Run:
    """The logical time and input scope of a pipeline run. All timestamps are naive UTC.

    clock: the logical run time, used to evaluate SLAs and populate audit columns.
    run_id: identifies the run's landing directories and log entries; derived from `clock` by default.
        Reusing an ID makes the run a retry, which does not ingest duplicates.
    load_date: the Silver and Gold snapshot to write; defaults to the date of `clock`.
    ingested_through: excludes Bronze rows ingested after this cutoff, to replay a past run.
    rebuild: recomputes results from all of Bronze instead of updating them incrementally.
    """

    clock: datetime
    run_id: str | None = None
    load_date: date | None = None
    ingested_through: datetime | None = None
    rebuild: bool = False

    def __post_init__(self) -> None:
        clock = _to_naive_utc(self.clock)
        resolved_fields = {
            "clock": clock,
            "run_id": self.run_id or f"run-{clock:%Y%m%dT%H%M%S}",
            "load_date": self.load_date or clock.date(),
            "ingested_through": self.ingested_through
            and _to_naive_utc(self.ingested_through),
        }
        for name, value in resolved_fields.items():
            object.__setattr__(self, name, value)

    @classmethod
    def morning_of(cls, run_date: date) -> "Run":
        """Create the daily run for a past date, reading Bronze as of its scheduled time."""
        clock = datetime.combine(run_date, DAILY_RUN_TIME)
        return cls(clock, ingested_through=clock)

    @classmethod
    def end_of(cls, run_date: date) -> "Run":
        """Create a run that includes all data ingested by the end of a past date."""
        clock = datetime.combine(run_date, time.max)
        return cls(clock, ingested_through=clock)

    @property
    def next_daily_clock(self) -> datetime:
        """The scheduled time of the next daily run."""
        scheduled_time = datetime.combine(self.clock.date(), DAILY_RUN_TIME)
        return (
            scheduled_time
            if scheduled_time > self.clock
            else scheduled_time + timedelta(days=1)
        )

    @property
    def stock_day(self) -> date:
        """The day before the load date, for which the run reports closing stock."""
        return self.load_date - timedelta(days=1)


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    )
