"""Persistent log of the completed steps of each run."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quaywatch.sources import files


@dataclass(frozen=True)
class RunLog:
    """Tracks progress with one marker file per run and step, written only once its output is complete."""

    spark: SparkSession
    path: str
    run: str

    def finished_steps(self) -> set[str]:
        """Return this run's completed steps, which a retry can skip."""
        file_names = files.list_names(self.spark, f"{self.path}/{self.run}")
        return {name.removesuffix(".json") for name in file_names}

    def mark_finished(self, step: str, duration_seconds: float) -> None:
        """Record a step's completion and duration."""
        record = {"step": step, "seconds": round(duration_seconds, 3)}
        files.write_record(self.spark, f"{self.path}/{self.run}/{step}.json", record)

    def later_runs(self) -> list[str]:
        """Return the runs after this one that have completed at least one step."""
        return [
            run for run in files.list_names(self.spark, self.path) if run > self.run
        ]
