"""Helpers for running Python on executors: code distribution, batch sizing and shared file system access."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanmart.sources.folders import Folder
from loanmart.sources.scratch import new_scratch_folder

Batches = Iterator[pa.RecordBatch]

_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_ROWS = 4096


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_folder(spark))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.add_file(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _batches_to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _INPUT_BATCH_ROWS).columns
                ),
                strict=True,
            )


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if buffered_size >= _OUTPUT_BATCH_BYTES or len(buffer) >= _OUTPUT_BATCH_ROWS:
            yield pa.record_batch(
                list(map(list, zip(*buffer, strict=True))), schema=schema
            )
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer, strict=True))), schema=schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples. Input and output are serialized as Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        return _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema)

    return map_batches(df, process_batches, schema)


def split_batches(batches: Batches, text_col: str, target_bytes: int) -> Batches:
    """Split batches into slices with about ``target_bytes`` of ``text_col`` each. Longer texts are kept whole."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, count in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, count)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their n + 1 boundary offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Check that the output folder is empty, write a ``_STARTED`` marker and return the folder's full URI."""
    folder = Folder(spark, path)
    if folder.count("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.add_file("_STARTED", "")
    return folder.uri


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that failed tasks can be retried safely."""
    file_system, path = resolve_file_system(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
