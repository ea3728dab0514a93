"""Run a job's stages in order, with retries, per-stage restart points and a run history."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from coursemart.errors import DataError, FailedStageError
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.sources.records import JsonRecordStore

log = logging.getLogger(__name__)

Stage = Callable[[], dict]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage, and the delay between attempts."""

    times: int = 3
    wait_seconds: float = 120

    def run(self, name: str, stage: Stage) -> dict:
        """Run ``stage`` with retries and return its result. A `DataError` is never retried."""
        for _ in range(self.times):
            try:
                return stage()
            except DataError:
                raise
            except Exception:
                log.exception(
                    "Stage %s failed; trying again in %s s", name, self.wait_seconds
                )
                time.sleep(self.wait_seconds)
        return stage()


# Replays of stored tables depend on no external service, so a short retry delay is enough.
REPLAY_RETRY = RetryPolicy(wait_seconds=1)
REPLAY_RUN_ID = REPLAY_TIMESTAMP.date().isoformat()


def run_stages(
    warehouse: Warehouse, run_id: str, stages: Mapping[str, Stage], retry: RetryPolicy
) -> dict:
    """Run the unfinished stages of ``run_id``, and return the combined summary of all stages.

    A stage that exhausts its retries aborts the run. The outcome is recorded on both success and
    failure; see `read_run_history`.
    """
    completed_stages = JsonRecordStore(
        warehouse.spark, f"{warehouse.run_folder(run_id)}/finished"
    )
    summary = {}
    for name, stage in stages.items():
        result = completed_stages.read(name)
        if result is None:
            try:
                result = retry.run(name, stage)
            except Exception as error:
                error_count = (
                    error.count if isinstance(error, FailedStageError) else None
                )
                _record_outcome(
                    warehouse,
                    run_id,
                    summary | {"failed_stage": name, "faults": error_count},
                )
                raise
            completed_stages.write(name, result)
        log.info("Run %s finished %s: %s", run_id, name, result)
        summary |= result
    if violated_rule := summary.get("broken_rule"):
        log.error("Run %s failed its audit on rule %s", run_id, violated_rule)
    _record_outcome(
        warehouse,
        run_id,
        summary | {"failed_stage": "audit" if violated_rule else None},
    )
    return summary


def read_run_history(warehouse: Warehouse) -> list[dict]:
    """Return the ``run_id``, ``failed_stage`` and summary of every run attempt, oldest first."""
    history = _history_store(warehouse)
    return [history.read(name) for name in history.names()]


def _record_outcome(warehouse: Warehouse, run_id: str, outcome: dict) -> None:
    _history_store(warehouse).write(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}", {"run_id": run_id} | outcome
    )


def _history_store(warehouse: Warehouse) -> JsonRecordStore:
    return JsonRecordStore(warehouse.spark, f"{warehouse.folder}/history")
