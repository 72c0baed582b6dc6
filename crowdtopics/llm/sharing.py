"""Broadcast this library's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CodeShippingWrapper:
    """Unpickles as ``value``. Uses cloudpickle because broadcasts, unlike task closures, pickle classes by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))
