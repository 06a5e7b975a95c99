"""Run Python functions over batches of text on the executors with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricboard.session import get_checkpoint_dir
from metricboard.sources.files import Directory

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array]


def map_texts(
    df: DataFrame,
    transform_factory: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: str,
    *,
    keep: Sequence[str],
) -> DataFrame:
    """Apply a batch transform and return the ``keep`` columns followed by the new columns in ``schema``.

    ``transform_factory`` is called once per task. The transform it returns receives batches of whole rows, with
    about ``BATCH_BYTES`` of ``text`` per batch, and returns their new columns.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )

    def transform_batches(batches: Batches) -> Iterator[Columns]:
        transform = transform_factory()
        for batch in split_batches(batches):
            yield [*(batch[name] for name in keep), *transform(batch)]

    return map_batches(df, transform_batches, output_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns. Empty partitions are skipped."""
    spark = df.sparkSession
    _distribute_package(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, 4 * BATCH_BYTES)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        # Share one allocator so Arrow and NumPy reuse each other's freed memory instead of keeping separate pools.
        pa.set_memory_pool(pa.system_memory_pool())
        for first_batch in batches:
            for columns in func(chain([first_batch], batches)):
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def split_batches(batches: Batches) -> Batches:
    """Split batches into slices of about ``BATCH_BYTES`` of text. An oversized text is the last row of its slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        n_slices = max(round(sizes.sum() / BATCH_BYTES), 1)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) * n_slices // max(sizes.sum(), 1),
            return_index=True,
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package's source files to the executors so it does not have to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _sources(files("metricboard"), "metricboard"):
            archive.writestr(name, source)
    staging_dir = Directory(
        spark, Directory(spark, get_checkpoint_dir(spark)).session_subfolder("library-")
    )
    name = f"{staging_dir.path.rpartition('/')[2]}.zip"
    staging_dir.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir.path}/{name}")


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
