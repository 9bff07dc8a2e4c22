"""Wrap row-level Python functions as Arrow UDF column expressions."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import typeshift

# Payloads are many times larger once decompressed, so process each batch in small slices.
SLICE_ROWS = 512
SLICE_BYTES = 4 * 1024 * 1024

# Serialize the helpers with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(typeshift)


def map_rows(func: Callable, return_type: str, *cols: Column | str) -> Column:
    """Return a column that evaluates ``func(*cols)`` for each row, in Arrow batches.

    Spark evaluates the UDF for all rows, even inside ``when``. To skip the work for some rows,
    mask the input columns instead.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            n_rows, n_bytes = len(arrays[0]), arrays[0].nbytes
            slice_size = min(SLICE_ROWS, 1 + n_rows * SLICE_BYTES // (n_bytes + 1))
            for start in range(0, n_rows, slice_size):
                values = (
                    array.slice(start, slice_size).to_pylist() for array in arrays
                )
                yield pa.array(list(map(func, *values)), arrow_type)

    evaluate.__name__ = func.__name__
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from copying
    # the call into filters on the result, which would parse each payload twice.
    return arrow_udf(evaluate, spark_type).asNondeterministic()(*cols)
