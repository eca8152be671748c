"""Row counts taken while a job writes its rows, so that counting reads nothing again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class RowCounts:
    """Counts the rows of the relations passed through :meth:`watch` during the next job that computes them.

    Tasks that run again after an executor is lost count again. :meth:`rows` gives
    None then, and the caller has to count in another way.
    """

    def __init__(self, spark: SparkSession, group: str):
        self.spark = spark
        self.group = group
        self.watched: dict[str, Observation] = {}

    def watch(self, name: str, rows: DataFrame) -> DataFrame:
        self.watched[name] = Observation(f"{self.group}-{name}")
        return rows.observe(self.watched[name], F.count(F.lit(1)).alias("rows"))

    def __enter__(self) -> RowCounts:
        context = self.spark.sparkContext
        self.before = context.getLocalProperty("spark.jobGroup.id"), context.getLocalProperty("spark.job.description")
        context.setJobGroup(self.group, "rows are counted while they are written")
        return self

    def __exit__(self, *_) -> None:
        context = self.spark.sparkContext
        context.setLocalProperty("spark.jobGroup.id", self.before[0])
        context.setLocalProperty("spark.job.description", self.before[1])

    def _ran_once(self) -> bool:
        status = self.spark.sparkContext.statusTracker()
        jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup(self.group)]
        stages = [status.getStageInfo(s) for j in jobs if j for s in j.stageIds]
        return all(s is None or s.currentAttemptId == 0 for s in stages)

    def rows(self) -> dict[str, int] | None:
        """Rows per watched relation, once the job has run."""
        return {name: seen.get["rows"] for name, seen in self.watched.items()} if self._ran_once() else None
