"""Step execution and completion tracking for a daily run."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from shelfpulse.sinks import files

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """A resumable daily run over the tables in ``folder``. Reruns skip completed steps."""

    spark: SparkSession
    folder: str
    day: date
    retry_wait_seconds: float = 0

    @property
    def batch(self) -> str:
        """The batch ID used for all of this run's table writes."""
        return self.day.isoformat()

    def is_finished(self, name: str) -> bool:
        return files.exists(self.spark, self._mark(name))

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless it has completed. Retry once on failure; a second failure is raised.

        The completion marker is written after the action, so the action must be idempotent.
        """
        if self.is_finished(name):
            _log.info("%s was already finished for %s", name, self.day)
            return
        try:
            action()
        except Exception as error:
            _log.warning(
                "%s failed with %s and is tried again", name, type(error).__name__
            )
            time.sleep(self.retry_wait_seconds)
            action()
        files.make_folder(self.spark, self._mark(name))

    def _mark(self, name: str) -> str:
        return f"{self.folder}/finished_steps/{self.day}/{name}"
