"""Run Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import holdfast
from holdfast.sources.filesystem import Folder
from holdfast.sources.scratch import new_scratch_path

BATCH_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
# A task may yield a record batch, a mapping of column names to values, or a list of row tuples.
TaskOutput = pa.RecordBatch | Mapping[str, object] | list[tuple]

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6 << 20
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[TaskOutput]],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches of about ``batch_bytes`` of text.

    Rows are never split. Also lowers the session's Arrow batch size limit unless one is already
    set, because several copies of each batch are held in memory before it reaches ``func``.
    """
    _ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_SETTING, _ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    column_names = df.columns

    def process_partition(batches: Batches) -> Batches:
        for output in func(
            _resize_batches(
                (b.rename_columns(column_names) for b in batches), batch_bytes
            )
        ):
            yield _to_record_batch(output, arrow_schema)

    # Use positional names, since Spark would parse a dot in a column name as nested field access.
    return df.toDF(*(f"c{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments, and flatten the rows it returns."""

    def process_batches(batches: Batches) -> Iterator[TaskOutput]:
        for batch in batches:
            yield [
                output_row
                for values in row_values(batch)
                for output_row in func(*values)
            ]

    return map_partitions(df, process_batches, schema)


def row_values(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``, or one oversized item."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def _resize_batches(batches: Batches, max_bytes: int) -> Batches:
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(row_sizes, max_bytes):
            yield batch[row_slice]
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def _to_record_batch(output: TaskOutput, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(output, pa.RecordBatch):
        return output
    if isinstance(output, Mapping):
        return pa.RecordBatch.from_pydict(output, schema)
    return pa.RecordBatch.from_struct_array(pa.array(output, pa.struct(schema)))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_root = Path(holdfast.__file__).parent
    archive = io.BytesIO()
    if package_root.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_root.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package_root.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.create("holdfast-code.zip", archive.getvalue())
        spark.sparkContext.addPyFile(folder.path("holdfast-code.zip"))
    _contexts_with_package.add(spark.sparkContext)
