"""Collect metrics during a write so that reporting needs no extra scan."""

import time
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, expr

# Timeout for observed metrics. Spark delivers them in an event that an overloaded driver may drop.
PATIENCE_SECONDS = 60


class WriteMetrics:
    """Named sums and counts observed during a single write.

    Attach the observation after the last shuffle. Spark counts each write task once regardless of
    retries, but would double-count an upstream task that is recomputed after its output is lost.
    """

    def __init__(self, aggregates: dict[Hashable, Column | str]):
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows``. The result must be written exactly once."""
        return rows.observe(self._observation, self._figures())

    def arrived(self) -> bool:
        """Return whether metrics arrive before the timeout. An empty shuffle input yields none."""
        future = self._observation._jo.future()
        deadline = time.monotonic() + PATIENCE_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.005)
        return future.isCompleted() and future.value().get().get().size() > 0

    def figures(self, rows: DataFrame) -> dict[Hashable, int]:
        """Return the metrics after the write, recomputing them from ``rows`` only on timeout."""
        future = self._observation._jo.future()
        deadline = time.monotonic() + PATIENCE_SECONDS
        while time.monotonic() < deadline:
            if future.isCompleted():
                return dict(zip(self._aggregates, self._observation.get["figures"]))
            time.sleep(0.005)
        return dict(zip(self._aggregates, rows.agg(self._figures()).first()["figures"]))

    def _figures(self) -> Column:
        # Always include count(*), since an observation needs at least one aggregate.
        aggregates = [*self._aggregates.values(), "count(*)"]
        if all(isinstance(aggregate, str) for aggregate in aggregates):
            return expr(f"array({', '.join(aggregates)}) AS figures")
        columns = (expr(agg) if isinstance(agg, str) else agg for agg in aggregates)
        return array(*columns).alias("figures")
