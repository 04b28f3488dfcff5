"""Simulate shuffle file loss in a local session, as happens when a cluster worker fails."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Poll frequently because tasks in a small stage finish within a few milliseconds of each other.
POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Mark all shuffle files as lost partway through Spark jobs run in this context.

    Completed tasks keep results based on the original files, while the remaining tasks read
    recomputed shuffle output. Each job gets at most one injected failure, because Spark aborts
    a stage after repeated failures.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    tracker = sc.statusTracker()
    host = sc.env().blockManager().blockManagerId().host()
    stages = sc.taskScheduler().rootPool().schedulableQueue()

    def has_partially_completed_stage() -> bool:
        # The status tracker only refreshes task counts every 100 ms, too slowly for short stages.
        return any(stage.tasksSuccessful() > 0 for stage in stages.toArray())

    def inject_failures() -> set[int]:
        affected_jobs = set()
        while not stop_event.wait(POLL_SECONDS):
            active_jobs = set(tracker.getActiveJobIds())
            if (
                active_jobs
                and active_jobs.isdisjoint(affected_jobs)
                and has_partially_completed_stage()
            ):
                sc.dagScheduler().workerRemoved("worker", host, "removed by a test")
                affected_jobs |= active_jobs
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job ran long enough to lose anything"
