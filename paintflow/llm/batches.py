"""Run NumPy code on the executors over size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paintflow.llm.columns import sanitized_text
from paintflow.llm.hashing import is_run_start
from paintflow.sources.files import Folder
from paintflow.sources.scratch import scratch_folder

Model = TypeVar("Model")

SLICE_BYTES = 2**20
_ARCHIVE_NAME = "paintflow-modules.zip"


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list]]:
    """Yield ``(start_row, texts)`` slices of about ``max_bytes`` without splitting any text."""
    for row_range in _row_ranges(texts, max_bytes):
        yield row_range.start, texts[row_range].to_pylist()


def iter_batch_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_range] for row_range in _row_ranges(batch["text"], SLICE_BYTES)
        )


def map_texts(
    spark: SparkSession,
    func: Callable[[Model, list], list | np.ndarray],
    model: Model,
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
    as_bytes: bool = False,
) -> Column:
    """Apply ``func(model, texts)`` as an Arrow UDF that returns one ``return_type`` value per text.

    Texts are passed as strings, or as UTF-8 bytes if ``as_bytes`` is set. The model is broadcast,
    so its size must not grow with the corpus.
    """
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_model(texts: pa.Array) -> pa.Array:
        values = (
            func(broadcast_model.value, chunk)
            for _, chunk in iter_text_slices(texts, max_bytes)
        )
        return pa.concat_arrays(
            [pa.array([], return_type), *(pa.array(v, return_type) for v in values)]
        )

    return apply_model(sanitized_text().cast("binary" if as_bytes else "string"))


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, in case it is installed only on the driver."""
    context = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in context.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that was already submitted with the application.
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark))
    folder.create_file(_ARCHIVE_NAME, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def _row_ranges(texts: pa.Array | pa.ChunkedArray, max_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start_rows = np.flatnonzero(is_run_start(end_offsets // max_bytes)).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(texts)])
