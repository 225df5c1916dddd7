"""The refresh pipeline's own event log.

Each pipeline update appends events in the shape the run report reads:
``id, timestamp, level, event_type, message, origin{update_id, flow_name},
details`` where ``details`` is JSON text. Flow progress events carry
``$.flow_progress.metrics.num_output_rows`` and, for Bronze, the expectation
counts at ``$.flow_progress.data_quality.expectations``.

Events are a handful of rows per micro-batch, built on the driver from
numbers Spark already returned (query progress and observed metrics).
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

EVENT_SCHEMA = ("id string, timestamp timestamp, level string, event_type string, message string, "
                "origin struct<update_id:string, flow_name:string>, details string")


class EventLog:
    """Appends the events of one pipeline update to a Parquet table."""

    def __init__(self, spark: SparkSession, path: str, update_id: str | None = None):
        self.spark = spark
        self.path = path
        self.update_id = update_id or str(uuid.uuid4())

    def _event(self, level: str, event_type: str, message: str, flow: str | None, details: dict) -> tuple:
        return (str(uuid.uuid4()), datetime.now(timezone.utc), level, event_type, message,
                (self.update_id, flow), json.dumps(details))

    def _append(self, *events: tuple) -> None:
        self.spark.createDataFrame(list(events), EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def update_started(self, cause: str = "scheduled run") -> None:
        self._append(self._event("INFO", "create_update", f"Update {self.update_id} started by {cause}.", None,
                                 {"create_update": {"cause": cause}}))

    def planned(self, techniques: dict[str, str]) -> None:
        """How each flow is going to be refreshed."""
        self._append(*[self._event("INFO", "planning_information",
                                   f"Flow '{flow}' has been planned to be executed as {technique}.", flow,
                                   {"planning_information": {"technique": technique}})
                       for flow, technique in techniques.items()])

    def completed(self, *flows: str) -> None:
        """Flows that ended well and report no row counts."""
        self._append(*[self._progress(flow, {"status": "COMPLETED"}) for flow in flows])

    def flow_progress(self, flow: str, status: str, rows_out: int | None = None,
                      expectations: list[dict] | None = None) -> None:
        progress: dict = {"status": status}
        if rows_out is not None:
            progress["metrics"] = {"num_output_rows": rows_out}
        if expectations is not None:
            progress["data_quality"] = {"expectations": expectations}
        self._append(self._progress(flow, progress))

    def _progress(self, flow: str, progress: dict) -> tuple:
        return self._event("INFO", "flow_progress", f"Flow '{flow}' is {progress['status']}.", flow,
                           {"flow_progress": progress})

    def error(self, flow: str | None, message: str) -> None:
        self._append(self._event("ERROR", "flow_progress", message, flow, {"flow_progress": {"status": "FAILED"}}))

    def update_finished(self, state: str) -> None:
        self._append(self._event("INFO", "update_progress", f"Update {self.update_id} is {state}.", None,
                                 {"update_progress": {"state": state}}))
