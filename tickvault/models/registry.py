"""Monthly models, kept side by side, for jobs that run on while new ones are trained.

Each model is saved to a folder of its own, which never changes, and then named in a
small log. Readers look at the log whenever they start a piece of work, so a new
model reaches a running job with its next micro-batch, and a model is never read
half-written. Training a month again supersedes its model in the same way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.models.training import load_model
from tickvault.sinks.tables import read_if_exists

#: Models that a driver keeps loaded.
_loaded = lru_cache(maxsize=24)(load_model)


@dataclass(frozen=True)
class MonthlyModels:
    """The models below the folder ``root``."""

    root: str

    def publish(self, spark: SparkSession, model: PipelineModel, year: int, month: int) -> None:
        """Make ``model`` the one trained on this month."""
        path = f"{self.root}/models/{year}-{month:02d}-{uuid.uuid4().hex}"
        model.write().save(path)
        row = spark.range(1).select(F.lit(year).alias("year"), F.lit(month).alias("month"), F.lit(path).alias("path"),
                                    F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(f"{self.root}/published")

    def months(self, spark: SparkSession) -> dict[tuple[int, int], str]:
        """Where the current model of each month lies."""
        log = read_if_exists(spark, f"{self.root}/published")
        if log is None:
            return {}
        latest = log.groupBy("year", "month").agg(F.max_by("path", F.struct("published_at", "path")).alias("path"))
        return {(r["year"], r["month"]): r["path"] for r in latest.collect()}

    def predict(self, rows: DataFrame, timestamp: str = "timestamp") -> DataFrame:
        """Score ``vector`` of each row by the model of the latest month before the row's own.

        Adds ``model_year``, ``model_month`` and ``prediction``; rows without an earlier model are left out."""
        models = sorted(self.months(rows.sparkSession).items())
        out = rows.select("*", *[F.lit(None).cast(t).alias(n) for n, t in
                                 (("model_year", "int"), ("model_month", "int"), ("prediction", "double"))]).where(F.lit(False))
        month = F.year(timestamp) * 12 + F.month(timestamp)
        for i, ((year, number), path) in enumerate(models):
            due = month > year * 12 + number
            if i + 1 < len(models):
                (next_year, next_number), _ = models[i + 1]
                due &= month <= next_year * 12 + next_number
            chosen = rows.where(due).withColumns({"model_year": F.lit(year), "model_month": F.lit(number)})
            out = out.unionByName(_loaded(path).transform(chosen))
        return out
