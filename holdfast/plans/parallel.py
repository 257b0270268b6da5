"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.warehouse import Warehouse

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run all jobs concurrently, so that small jobs use the cores that large ones leave idle.

    Waits for every job to finish, then raises the first failure, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = {
            name: pool.submit(inherit_job_group(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def publish_concurrently(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables concurrently and return the written DataFrames by name."""
    jobs = {name: partial(warehouse.publish, name, df) for name, df in tables.items()}
    return run_concurrently(warehouse.spark, jobs)
