"""Running independent steps of a build side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")

#: Steps that submit their Spark jobs at a time.
SIDE_BY_SIDE = 8


def side_by_side(spark: SparkSession, steps: Iterable[Callable[[], R]]) -> list[R]:
    """Results of steps that don't need each other, in the order given.

    While one step is being planned, or waits for its last tasks, the others
    use the free cores. All steps end before an error of one is raised.
    """
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
