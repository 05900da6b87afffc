"""Test scheduling order and failure handling in the concurrent job queue."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from homeworth.session import CONCURRENT_JOBS, job_queue
from tests.support import settings

TIMEOUT_SECONDS = 60


def test_jobs_from_different_callers_are_not_interleaved(spark):
    start_order = []
    with settings(spark, {CONCURRENT_JOBS: 1}), job_queue(
        spark
    ) as map_jobs, ThreadPoolExecutor(3) as caller_pool:
        list(
            caller_pool.map(lambda name: map_jobs(start_order.append, name * 20), "abc")
        )
    assert len(start_order) == 60 and start_order == sorted(
        start_order, key=start_order.index
    )


def test_failure_waits_for_running_jobs_and_leaves_queue_usable(spark):
    job_started = threading.Event()
    failure_started = threading.Event()
    results = []

    def failing_job():
        assert job_started.wait(TIMEOUT_SECONDS)
        failure_started.set()
        raise InterruptedError

    def slow_job():
        job_started.set()
        assert failure_started.wait(TIMEOUT_SECONDS)
        results.append(spark.range(3).count())

    with job_queue(spark) as map_jobs:
        with pytest.raises(InterruptedError):
            map_jobs(lambda job: job(), [failing_job, slow_job])
        assert results == [3]
        assert map_jobs(pow, [2, 3], [3, 2]) == [8, 9]
