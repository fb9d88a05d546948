"""Running independent Spark jobs side by side.

Spark schedules jobs submitted from different driver threads concurrently, so
independent outputs (the tabs of an ingest, the reports of a refresh) do not wait for
each other's small stages. Only job handles and small results live on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

#: Jobs submitted at once; enough to overlap small stages without flooding the scheduler.
DEFAULT_CONCURRENCY = 4


def run_all(tasks: Sequence[Callable[[], T]], concurrency: int = DEFAULT_CONCURRENCY) -> list[T]:
    """Run each task (a function submitting Spark jobs) and return results in order.

    The first exception raised by a task is raised here after all tasks finish.
    """
    if concurrency <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
