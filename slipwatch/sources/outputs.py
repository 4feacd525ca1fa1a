"""Output tables that jobs write to a target folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from slipwatch.sources import layouts
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.runs import RunLog
from slipwatch.sources.scratch import new_scratch_path
from slipwatch.sources.table import StoredTable
from slipwatch.study import Study


class Outputs:
    """Output tables for one study. ``folder`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "outputs")

    def table(self, name: str, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", spec)

    def create_tables(self) -> None:
        """Create the typed event, worklist and extract tables if they do not exist."""
        for table in (self.events, self.worklist, self.access):
            table.create_if_absent()

    def begin_run(self, job: str, study: Study) -> dict[str, int]:
        """Record the start of a run and return the pre-run version of each result table."""
        return self.runs.begin(
            job, study, {name: t.version() for name, t in self.results.items()}
        )

    @cached_property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.folder}/runs")

    @property
    def results(self) -> dict[str, StoredTable]:
        """Tables populated by a full run, keyed by name."""
        return {
            "matches": self.matches,
            "review": self.review,
            "events": self.events,
            "rejected_events": self.rejected_events,
            "intervals": self.intervals,
            "access": self.access,
            "rejected_access": self.rejected_access,
        }

    @cached_property
    def matches(self) -> StoredTable:
        """Events from the latest search, before enrichment."""
        return self.table("matches", layouts.MATCHES)

    @cached_property
    def review(self) -> StoredTable:
        """Events from the latest search, with human-readable labels."""
        return self.table("review", layouts.REVIEW)

    @cached_property
    def events(self) -> StoredTable:
        """Enriched events from all loads. The table has no primary key."""
        return self.table("events", layouts.EVENTS)

    @cached_property
    def rejected_events(self) -> StoredTable:
        return self.table("rejected_events", layouts.EVENTS.quarantine())

    @cached_property
    def intervals(self) -> StoredTable:
        """Per-user time intervals to extract from the access log, derived from the events."""
        return self.table("intervals", layouts.INTERVALS)

    @cached_property
    def worklist(self) -> StoredTable:
        """Intervals with their extraction status."""
        return self.table("worklist", layouts.WORKLIST)

    @cached_property
    def access(self) -> StoredTable:
        """Extracted access rows, unique by time, process and instant."""
        return self.table("access", layouts.ACCESS)

    @cached_property
    def rejected_access(self) -> StoredTable:
        return self.table("rejected_access", layouts.ACCESS.quarantine())

    @cached_property
    def masks(self) -> StoredTable:
        """Mapping from real IDs to masked IDs. Must not be shared along with the masked exports."""
        return self.table("private/masks", layouts.MASKS)
