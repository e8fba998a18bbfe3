"""Refresh cycle for any scheduler: runs the pass, defect and warehouse jobs in order."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from paintflow.jobs.defects import DefectSettings, refresh_summary
from paintflow.jobs.passes import run_pass_job
from paintflow.jobs.warehouse import refresh_warehouse
from paintflow.sources.store import Snapshot, Store
from paintflow.sources.tables import Source

LAST_COMPLETE_CYCLE = "cycle.completed_at"
logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepOutcome:
    """A step's status (success, failed or skipped) and the store snapshot taken after it."""

    step: str
    status: str
    state: Snapshot


def run_cycle(
    store: Store,
    source: Source,
    now: datetime,
    settings: DefectSettings = DefectSettings(),
    database: str | None = None,
) -> list[StepOutcome]:
    """Run the three steps from the stored watermarks, skipping the rest after a failure.

    Failures are logged and returned rather than raised. ``LAST_COMPLETE_CYCLE`` is updated only
    when every step succeeds, so health checks should monitor that marker.
    """
    steps = {
        # The warehouse step builds the enriched fact table, so the pass step can skip it.
        "passes": lambda: run_pass_job(
            store,
            source("station_passes"),
            source("project_orders"),
            now,
            with_fact=False,
        ),
        "defects": lambda: refresh_summary(store, source, now, settings),
        "warehouse": lambda: refresh_warehouse(store, source, now, database=database),
    }
    outcomes: list[StepOutcome] = []
    for step, run_step in steps.items():
        status = (
            "success"
            if all(prior.status == "success" for prior in outcomes)
            else "skipped"
        )
        started_at = datetime.now(UTC).isoformat()
        message = None
        try:
            if status == "success":
                run_step()
        except Exception as error:
            logger.exception("step %s of the refresh cycle failed", step)
            status, message = "failed", f"{type(error).__name__}: {error}"
        with store.run(f"cycle.{step}") as run:
            run.report(status=status, started_at=started_at, message=message)
        outcomes.append(StepOutcome(step, status, store.latest()))
    if outcomes[-1].status == "success":
        with store.run("cycle") as run:
            run.marks[LAST_COMPLETE_CYCLE] = now.isoformat()
    return outcomes
