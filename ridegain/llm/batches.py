"""Helpers for running Python UDFs on size-limited Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridegain.session import apply_defaults

# Intermediate arrays use about 30x the memory of the input text, so Spark's 64 MB default is too large.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit. Rows are never split."""
    apply_defaults(spark, SMALL_BATCH_CONF)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *, once: bool = False
) -> Callable[..., Column]:
    """Create a UDF that maps one Arrow array per argument to an array of `return_type`.

    Spark inlines a UDF call into every other Python UDF that consumes its result. `once` marks the UDF as
    nondeterministic to avoid this repeated evaluation, at the cost of blocking filter pushdown past the call.
    """
    use_small_batches(SparkSession.active())
    udf = F.arrow_udf(lambda *arrays: func(*arrays), return_type)
    return udf.asNondeterministic() if once else udf


def make_row_udf(
    func: Callable[..., object], return_type: str, *, once: bool = False
) -> Callable[..., Column]:
    """Like `make_batch_udf`, but call `func` per row with plain Python values. Structs are represented as dicts."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return make_batch_udf(map_rows, return_type, once=once)
