"""Broadcast a model to executors that do not have this library installed."""

from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class SelfContainedBroadcast(Generic[T]):
    """A broadcast value serialised together with its code. Each task deserialises it once."""

    def __init__(self, spark: SparkSession, value: T):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        """The deserialised value, for use inside a task."""
        return cloudpickle.loads(self._packed.value)

    def release(self) -> None:
        """Unpersist the executors' copies. A task that reruns later fetches the broadcast again."""
        self._packed.unpersist()
