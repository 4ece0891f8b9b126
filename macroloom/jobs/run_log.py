"""Ingestion audit log: each run is logged as 'running' and later with its outcome."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from macroloom.operators.ingestion import RUN_KEY
from macroloom.operators.runs import get_latest_run_states
from macroloom.operators.scaling.ranking import assign_surrogate_ids
from macroloom.schemas import RUN_LOG
from macroloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunLog:
    """The warehouse run log, scoped to one job. A run's `log_id` is stable across reruns."""

    warehouse: Warehouse
    job: str
    run_time: datetime

    def runs(self, df: DataFrame) -> DataFrame:
        """Return the latest state of each of this job's runs whose key appears in `df`."""
        events = self.warehouse.read(RUN_LOG).filter(col("job") == self.job)
        matched_events = events.join(
            df.select(RUN_KEY).distinct(), RUN_KEY, "left_semi"
        )
        return get_latest_run_states(matched_events.select(events.columns))

    @contextmanager
    def running(self, responses: DataFrame) -> Iterator[None]:
        """Log the new runs in `responses` as started, and as failed if the block raises."""
        log = self.warehouse.read(RUN_LOG)
        started_runs = responses.groupBy(RUN_KEY).agg(
            count_distinct("source_series_id").alias("series_count"),
            F.min("fetched_at").alias("ingestion_start"),
        )
        sources = self.warehouse.sources.groupBy("source_name").agg(
            F.min("source_id").alias("source_id")
        )
        new_runs = (
            started_runs.join(log.filter(col("job") == self.job), RUN_KEY, "left_anti")
            .join(sources, "source_name", "left")
            .withColumns({"status": lit("running"), "event_no": lit(0)})
        )
        self._append(assign_surrogate_ids(new_runs, RUN_KEY, log, "log_id"))
        try:
            yield
        except Exception as error:
            aborted_runs = self.runs(started_runs).filter("status = 'running'")
            self.finish(
                aborted_runs.select(
                    *RUN_KEY,
                    lit("failed").alias("status"),
                    lit(self.run_time).alias("ingestion_end"),
                    lit(f"{type(error).__name__}: {error}").alias("error_message"),
                )
            )
            raise

    def finish(self, outcomes: DataFrame) -> None:
        """Log the outcomes of started runs, skipping any that match the latest logged state."""
        fields = [name for name in outcomes.columns if name not in RUN_KEY]
        outcome_structs = outcomes.select(*RUN_KEY, struct(*fields).alias("outcome"))
        self._append(
            self.runs(outcomes)
            .join(outcome_structs, RUN_KEY)
            .filter(~struct(*fields).eqNullSafe(col("outcome")))
            .withColumns({name: col("outcome")[name] for name in fields})
            .withColumn("event_no", col("event_no") + 1)
        )

    def _append(self, events: DataFrame) -> None:
        audit_columns = {"job": lit(self.job), "created_at": lit(self.run_time)}
        self.warehouse.append(RUN_LOG, events.withColumns(audit_columns))
