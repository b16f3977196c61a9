"""Broadcasting of objects such as vocabularies and indexes to all Python workers."""

import gc
import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastObject[T]:
    """A broadcast object serialised together with its class, so executors do not need the package installed.

    Each worker deserialises it once and reuses it across tasks, along with anything the object has cached.
    """

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """The worker-local copy, deserialised on first access."""
        payload = self._broadcast.value
        if "value" not in payload:
            # Objects from earlier jobs remain in reference cycles, and hold far more memory than the GC accounts for.
            gc.collect()
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]
