"""Stage orchestration: parallel execution, retries and per-run completion markers."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.lineage import intermediate_results
from haulhouse.run import Run
from haulhouse.sources import folders
from haulhouse.sources.schemas import SchemaMismatchError

log = logging.getLogger(__name__)

Step = Callable[[], Any]


def run_in_parallel(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run independent steps concurrently so that small writes do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def chain_steps(*steps: Step) -> Step:
    """Return a step that runs the given steps sequentially, stopping at the first failure."""
    return lambda: [step() for step in steps]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed stage and the delay between attempts."""

    count: int = 3
    wait_seconds: float = 120


@dataclass(frozen=True)
class StageRunner:
    """Executes the stages of one run. Each completed stage writes a marker so it is skipped on restart."""

    lake: Lakehouse
    run: Run
    retries: RetryPolicy = RetryPolicy()

    def stage(self, name: str, job: Callable[..., Any], *args: Any) -> Step:
        """Return a step that calls `job(lake, *args)` unless the stage has already completed."""
        return partial(self._run_once, name, partial(job, self.lake, *args))

    def is_finished(self, name: str) -> bool:
        return folders.exists(self.lake.spark, self._marker(name))

    def _marker(self, name: str) -> str:
        return f"{self.lake.control_dir}/stages/{self.run.load_date}/{self.run.run_id}/{name}"

    def _run_once(self, name: str, step: Step) -> None:
        if self.is_finished(name):
            log.info("Skipping %s, which has already finished", name)
            return
        with intermediate_results():
            result = self._with_retries(name, step)
        folders.create_text(self.lake.spark, self._marker(name), f"{result}\n")
        log.info("Finished %s: %s", name, "done" if result is None else result)

    def _with_retries(self, name: str, step: Step) -> Any:
        for attempt in range(1, self.retries.count + 1):
            try:
                return step()
            except SchemaMismatchError:
                raise
            except Exception:
                log.warning("Attempt %d of %s failed", attempt, name, exc_info=True)
                time.sleep(self.retries.wait_seconds)
        return step()
