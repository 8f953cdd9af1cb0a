"""Concurrency and retry helpers for job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. An exception is raised only after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step, and the delay between attempts."""

    times: int = 1
    pause_seconds: float = 30

    def run(self, step: Callable[[], Result]) -> Result:
        for _ in range(self.times):
            try:
                return step()
            except Exception as error:
                log.warning("trying again in %s s after: %s", self.pause_seconds, error)
                time.sleep(self.pause_seconds)
        return step()
