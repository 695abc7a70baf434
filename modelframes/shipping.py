"""Broadcast models to Python workers and cache them there, so each worker initializes a model once across jobs."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from types import ModuleType
from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Per-worker cache capacity in bytes. The least recently used models are evicted to stay within it.
WORKER_BYTES = 256 << 20
_WORKER_CACHE_NAME = "modelframes_worker_models"


class Shipped(Generic[T]):
    """A broadcast ``value`` that is lazily initialized with ``init_fn`` and cached on each worker.

    The caller must check the size of ``value``. ``n_bytes`` is the estimated size of the initialized object.
    """

    def __init__(
        self, spark: SparkSession, value: Any, init_fn: Callable[[Any], T], n_bytes: int
    ) -> None:
        self._broadcast = spark.sparkContext.broadcast(value)
        self._key = uuid.uuid4().hex
        self._set_up, self._n_bytes = init_fn, n_bytes

    def get(self) -> T:
        """Return the cached object, initializing it on a cache miss. Call this from within a task.

        A worker drops a broadcast as soon as it runs a task that does not use it, and this module's globals are
        deserialized again for every task. The cache is therefore stored in a worker-local module in ``sys.modules``.
        """
        cache = vars(
            sys.modules.setdefault(_WORKER_CACHE_NAME, ModuleType(_WORKER_CACHE_NAME))
        ).setdefault("kept", {})
        entry = cache.pop(self._key, None)
        while (
            entry is None
            and cache
            and self._n_bytes + sum(size for size, _ in cache.values()) > WORKER_BYTES
        ):
            del cache[next(iter(cache))]
        cache[self._key] = entry or (self._n_bytes, self._set_up(self._broadcast.value))
        return cache[self._key][1]
