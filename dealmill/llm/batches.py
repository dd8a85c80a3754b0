"""Helpers for running NumPy code on executors over Arrow text batches, in chunks of bounded byte size."""

import io
import string
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dealmill.llm.documents import coalesce_empty
from dealmill.sources.scratch import application_folder

CHUNK_BYTES = 1 << 20

# Maps A-Z to a-z, and every non-alphanumeric ASCII character to zero.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or byte in _ALPHANUMERIC else 0 for byte in range(256)
).lower()

_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    folder = application_folder(spark)
    archive_name = f"{package_dir.name}-sources.zip"
    with _ship_package_lock:
        if folder.has(archive_name):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder.create_file(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.resolve(archive_name))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(coalesce_empty(text))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    result_type: str,
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. It must return one value per text."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(apply_in_chunks, spark_type)(sanitize_utf8(text_column))


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices, each exceeding ``max_bytes`` by at most the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a byte buffer and the start offset of each string."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts and the offsets that delimit each text's words.

    A word is a run of digits, letters and non-ASCII characters. Only A-Z is lowercased.
    """
    data, offsets = utf8_bytes(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_word_byte = case_folded != 0
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = strings_from_buffer(
        case_folded[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
