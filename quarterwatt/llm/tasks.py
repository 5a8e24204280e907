"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterwatt.llm.words import prefix_sums, run_starts
from quarterwatt.storage import paths
from quarterwatt.storage.workspace import new_temp_path

SLICE_BYTES = 256 * 1024
_SUM_BLOCK_SIZE = 32 * 1024

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("quarterwatt"), "quarterwatt"
        ):
            zip_file.writestr(name, source)
    file_system, hadoop_path = paths.resolve(
        spark, new_temp_path(spark, "code") + ".zip"
    )
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(archive.getvalue())
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(spark.sparkContext)


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    ship_code(spark)
    return spark.sparkContext.broadcast(model)


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` text bytes or list elements, never splitting a row.

    Structs are measured by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    is_list = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    starts = prefix_sums(sizes.fill_null(0).to_numpy() + 1)[:-1]
    for start, stop in pairwise([*run_starts(starts // slice_size), len(values)]):
        yield slice(start, stop)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def with_computed_columns[T](
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[T, pa.Array], list],
    model: T,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``compute(model, values)`` returns one array per column for a slice of ``input_col``. No other
    column is sent to Python.
    """
    result_type = StructType.fromDDL(schema)
    names = result_type.names
    broadcast_model = share(df.sparkSession, model)

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_slices(values, slice_size):
                yield pa.StructArray.from_arrays(
                    compute(broadcast_model.value, values[chunk]), names
                )

    result = compute_columns(input_col)
    return df.withColumns({name: result[name] for name in names})


def aggregate_array_sum(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum a fixed-shape array over all rows; ``add_batch(total, batch)`` accumulates in place.

    Partial sums are merged block by block in a shuffle, so the driver collects only one array
    regardless of the number of tasks.
    """
    ship_code(df.sparkSession)
    schema = "start long, block binary"

    def compress_block(start: int, block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"start": [start], "block": [zstandard.compress(block.data, 1)]}
        )

    def decompress_block(block: pa.Scalar) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(block.as_py()))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        for start in range(0, total.size, _SUM_BLOCK_SIZE):
            if (block := total.ravel()[start : start + _SUM_BLOCK_SIZE]).any():
                yield compress_block(start, block)

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            decompress_block(block) for batch in batches for block in batch["block"]
        )
        yield compress_block(key[0].as_py(), sum(blocks))

    partial_sums = df.mapInArrow(sum_partition, schema)
    totals = partial_sums.groupBy("start").applyInArrow(sum_blocks, schema).toArrow()
    result = np.zeros(shape)
    for start, block in zip(totals["start"].to_pylist(), totals["block"]):
        result.ravel()[start : start + _SUM_BLOCK_SIZE] = decompress_block(block)
    return result


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
