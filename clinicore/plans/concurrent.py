"""Running independent Spark jobs at the same time.

A Spark application may submit jobs from several threads; the scheduler runs
their tasks side by side when slots are free. Independent steps (statistics of
different tables, writes of different tables or reports) therefore overlap
instead of queueing, which matters whenever one job cannot fill the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: Mapping[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run named zero-argument callables concurrently; results keep the input order.

    After an exception no further task starts; it is raised once the running ones have ended.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        _, waiting = wait(futures.values(), return_when=FIRST_EXCEPTION)
        for future in waiting:
            future.cancel()
    failed = [f for f in futures.values() if not f.cancelled() and f.exception()]
    return {k: f.result() for k, f in futures.items()} if not failed else failed[0].result()
