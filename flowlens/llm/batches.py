"""Appending columns that Python computes from whole values, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256
#: Spark's bound for the size of an Arrow batch, and the bound for texts.
BATCH_SIZE, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def bound_batches(spark: SparkSession) -> None:
    """From now on, Python gets rows in batches of a few MB, unless the session has a bound of its own.

    Spark otherwise puts 10,000 rows into a batch, however long their texts
    are, and each task holds a batch twice, in the executor and in Python.
    """
    if BATCH_SIZE not in spark.conf.getAll:
        spark.conf.set(BATCH_SIZE, TEXT_BATCH)


def with_columns(df: DataFrame, schema: str, prepare: Callable[[], Callable], *inputs: str, arrow: bool = False) -> DataFrame:
    """`df` with the columns of `schema`, computed row by row from the columns `inputs`.

    `prepare` runs once per task and returns a function from the list of
    values of each input to the list of values of each new column; with
    `arrow`, both are Arrow arrays instead of lists. All other
    columns pass through; one that has the name of a new column (in any
    letter case) is replaced. A task holds `ROWS_AT_ONCE` rows of Python
    values at a time, however many rows an Arrow batch has.
    """
    bound_batches(df.sparkSession)
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in new.names}
    at = [df.columns.index(name) for name in inputs]
    keep = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    out = StructType([df.schema[i] for i in keep] + new.fields)
    types = [to_arrow_type(field.dataType) for field in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark uses a worker for many tasks; what earlier ones took goes back to the system.
        pa.default_memory_pool().release_unused()
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = compute(*(part.column(i) if arrow else part.column(i).to_pylist() for i in at))
                columns = [part.column(i) for i in keep] + [v if arrow else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return df.mapInArrow(run, out)
