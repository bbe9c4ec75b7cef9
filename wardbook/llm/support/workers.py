"""Helpers for running this package's functions on executors in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import wardbook
from wardbook.functions.columns import ColumnOrName
from wardbook.llm.support.arrays import differs_from_previous, offsets_from_sizes
from wardbook.llm.support.columns import sanitise_text
from wardbook.sources.files import HadoopDirectory
from wardbook.sources.scratch import get_checkpoint_dir

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_ROW_OVERHEAD = 64
_ARCHIVE_NAME = "wardbook.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size if it is not set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if not any(file.endswith(_ARCHIVE_NAME) for file in sc.listFiles):
        sc.addPyFile(write_shared_file(spark, _ARCHIVE_NAME, _build_package_archive()))


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write `content` to `<uuid>-<name>` in the shared checkpoint directory and return the path."""
    directory = HadoopDirectory(spark, get_checkpoint_dir(spark))
    name = f"{uuid.uuid4().hex}-{name}"
    directory.create(name, content)
    return f"{directory.path}/{name}"


def _build_package_archive() -> bytes:
    package_dir = Path(wardbook.__file__).parent
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def iter_slices(rows: pa.Array, target_size: int = 2**20) -> Iterator[slice]:
    """Yield slices of about `target_size` text bytes or list elements, without splitting rows."""
    length_func = (
        pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    )
    sizes = length_func(rows).to_numpy() + _ROW_OVERHEAD
    starts = np.flatnonzero(
        differs_from_previous(offsets_from_sizes(sizes)[:-1] // target_size)
    )
    for start, stop in pairwise([0, *starts[1:].tolist(), len(rows)]):
        yield slice(start, stop)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark reuses its Python workers, which would otherwise hold their peak memory in all later jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    slice_bytes: int = 2**20,
) -> Column:
    """Apply the vectorised `func` to `sanitise_text(text)` as an Arrow UDF.

    Output can be several times larger than the input, so each slice's result is yielded immediately.
    """
    prepare_workers(spark)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])
            release_memory()

    return F.arrow_udf(map_batches, return_type)(sanitise_text(text))
