"""Helpers to limit Python worker memory usage outside the executor's JVM heap."""

from __future__ import annotations

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Three copies of a batch are held in memory during transfer. The setting is not restored, since
    query plans read it at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def releasing(work: Callable) -> Callable:
    """Decorate a task function or generator to release freed memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain their peak memory usage.
    """

    @wraps(work)
    def function_wrapper(*args):
        result = work(*args)
        _release_memory()
        return result

    @wraps(work)
    def generator_wrapper(*args):
        yield from work(*args)
        _release_memory()

    wrapper = (
        generator_wrapper if inspect.isgeneratorfunction(work) else function_wrapper
    )
    # Spark counts a function's parameters to decide whether to pass it the grouping key.
    wrapper.__signature__ = inspect.signature(work)
    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
