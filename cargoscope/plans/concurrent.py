"""Running independent Spark jobs of one pipeline at the same time.

Spark accepts jobs from several driver threads at once and shares the
executors between them. Steps of a build that do not depend on each other
(for example dimensions that read only source tables) are submitted together,
so small steps overlap their scheduling overhead and large ones keep every
executor busy. Dependencies are expressed as ordered waves.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_together(tasks: dict[str, Callable[[], R]]) -> dict[str, R]:
    """Run the tasks on parallel driver threads; re-raises the first failure after all finish."""
    if not tasks:
        return {}
    if len(tasks) == 1:
        ((name, task),) = tasks.items()
        return {name: task()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
