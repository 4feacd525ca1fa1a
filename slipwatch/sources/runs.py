"""Per-target log of runs that update multiple tables in sequence."""

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import SparkSession

from slipwatch.sources.files import Folder
from slipwatch.study import Study


class RunLog:
    """A sequentially numbered log of alternating run-start and run-finish entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def is_unfinished(self) -> bool:
        return len(self._folder.names()) % 2 == 1

    def check(self, study: Study) -> None:
        """Raise ``ValueError`` if any setting other than the period differs from earlier runs."""
        if entry_names := self._folder.names():
            stored = self._read(entry_names[0])["settings"]
            requested = _serialize_settings(study)
            if mismatches := [
                f"{key} {stored[key]}"
                for key in stored
                if stored[key] != requested[key]
            ]:
                raise ValueError(
                    f"this target was made with {', '.join(mismatches)}; use a new one"
                )

    def begin(
        self, job: str, study: Study, versions: Mapping[str, int]
    ) -> dict[str, int]:
        """Start or resume a run and return the table versions from before it first started."""
        self.check(study)
        run_name = f"{job} from {study.period.start} to {study.period.end}"
        if not self.is_unfinished():
            self._add(
                "begun",
                {
                    "run": run_name,
                    "settings": _serialize_settings(study),
                    "versions": versions,
                },
            )
        start_entry = self._read(self._folder.names()[-1])
        if start_entry["run"] != run_name:
            raise RuntimeError(
                f"first start {start_entry['run']} again, which was stopped"
            )
        return start_entry["versions"]

    def finish(self) -> None:
        self._add("finished", {})

    def _add(self, entry_type: str, entry: dict) -> None:
        self._folder.publish_text(
            f"{len(self._folder.names()):010}-{entry_type}.json", json.dumps(entry)
        )

    def _read(self, name: str) -> dict:
        return json.loads(self._folder.read_text(name))


def _serialize_settings(study: Study) -> dict[str, str]:
    return {
        name: str(value) for name, value in asdict(study).items() if name != "period"
    }
