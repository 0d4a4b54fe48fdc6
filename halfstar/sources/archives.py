"""Discover zipped exports, extract their data members and check them for corruption.

Zip files aren't splittable, so each archive is decompressed by a single task. The task emits
blocks of text, which are shuffled before being split into lines and parsed. A very large archive
therefore causes skew only in the decompression stage.
"""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    posexplode,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfstar.concurrency import shuffle_partitions
from halfstar.sources.files import file_name, list_input_files

# Pickle by value so executors can run this module's helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File names of an export's data members, which may be in any directory of the archive.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

BLOCK_CHARS = 1 << 20
# Maximum uncompressed bytes per archive to buffer in memory until its checksums are verified.
HELD_BYTES = 64 << 20

_BLOCK_SCHEMA = (
    "member string, first_line_no bigint, n_lines bigint, text string, problem string"
)
_BLOCK_TYPE = pa.struct(
    {
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "n_lines": pa.int64(),
        "text": pa.string(),
        "problem": pa.string(),
    }
)
# Exceptions that `zipfile` raises for truncated, corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_name` and `content` of each `*.zip` file in `folder`."""
    return _scan(spark, folder, "content")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, size and modification time of each zip file in `folder` without reading it."""
    return _scan(spark, folder, "length", "modificationTime")


def fingerprint(archives: DataFrame) -> str:
    """Compute a short digest of the archives, or of their listing, to detect changed rows."""
    digest = archives.agg(bit_xor(xxhash64(*archives.columns))).first()[0] or 0
    return f"{digest % 2**64:016x}"


def unpack(archives: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Replace each archive's `content` with blocks of complete lines from its data members.

    A block has `member`, `first_line_no`, `n_lines` and `text`. Each archive also produces a status
    row with a null `member`, whose `problem` holds the error message, if any. A corrupt archive
    produces no blocks, even if some of its members are intact.
    """
    passthrough_schema = archives.drop("content").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_BLOCK_SCHEMA)])
    return archives.mapInArrow(
        lambda batches: _unpack_batches(batches, block_chars), schema
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks evenly across the cluster, regardless of their source archive."""
    num_partitions = shuffle_partitions(blocks.sparkSession)
    return blocks.repartition(num_partitions, *blocks.drop("text", "problem").columns)


def explode_member_lines(blocks: DataFrame, name: str | None = None) -> DataFrame:
    """Explode blocks into `member`, `line_no` and `line`, optionally filtering by member name."""
    member_filter = col("member").isNotNull() if name is None else is_member(name)
    passthrough_cols = [
        column for column in blocks.columns if column not in _BLOCK_TYPE.names
    ]
    return (
        blocks.filter(member_filter)
        .select("*", posexplode(split("text", "\n")).alias("offset", "line"))
        .select(
            *passthrough_cols,
            "member",
            expr("first_line_no + offset AS line_no"),
            "line",
        )
    )


def is_member(name: str) -> Column:
    """Check whether `member` has the given file name, in any directory."""
    return substring_index("member", "/", -1) == name


def _scan(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return each zip file's name and the requested `columns`, which are null for empty files."""
    scan = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )
    archives = scan.select(file_name(), *columns)
    # Spark lists empty files but doesn't scan them, and an empty download must be reported.
    empty_zips = list_input_files(scan).join(
        archives.select("file_name"), "file_name", "left_anti"
    )
    return archives.unionByName(empty_zips, allowMissingColumns=True)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Unpack archives into blocks, flushing about every `block_chars` of text to bound memory."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        row_indices, blocks, buffered_chars = [], [], 0
        for row_index, content in enumerate(batch["content"]):
            for block in _iter_archive_blocks(content.as_py() or b"", block_chars):
                row_indices.append(row_index)
                blocks.append(block)
                buffered_chars += len(block.get("text", ""))
                if buffered_chars >= block_chars:
                    yield _build_block_batch(passthrough.take(row_indices), blocks)
                    row_indices, blocks, buffered_chars = [], [], 0
        if blocks:
            yield _build_block_batch(passthrough.take(row_indices), blocks)


def _build_block_batch(
    passthrough: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    columns = [*passthrough.columns, *pa.array(blocks, _BLOCK_TYPE).flatten()]
    return pa.RecordBatch.from_arrays(
        columns, [*passthrough.schema.names, *_BLOCK_TYPE.names]
    )


def _iter_archive_blocks(content: bytes, block_chars: int) -> Iterator[dict]:
    """Yield an archive's status row, then its blocks if every data member passes its checksum.

    A checksum is verified only once its member has been fully read, so an archive too large to
    buffer is decompressed twice. `zipfile` never returns more than a member's declared size, so
    an incorrect size can't exhaust memory.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = _list_data_members(archive)
        blocks = _iter_text_blocks(archive, members, block_chars)
        if sum(archive.getinfo(member).file_size for member in members) <= HELD_BYTES:
            blocks = list(blocks)
        else:
            _verify_checksums(archive, members)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    yield {"problem": None}
    yield from blocks


def _list_data_members(archive: zipfile.ZipFile) -> list[str]:
    """List the distinct data member paths. Opening a duplicated path reads its last entry."""
    return [
        path
        for path in dict.fromkeys(archive.namelist())
        if path.rsplit("/", 1)[-1] in (RATINGS_MEMBER, MOVIES_MEMBER)
    ]


def _iter_text_blocks(
    archive: zipfile.ZipFile, members: list[str], block_chars: int
) -> Iterator[dict]:
    for member in members:
        # Universal newlines mode normalizes CRLF and CR to LF.
        with io.TextIOWrapper(
            archive.open(member), "utf-8", errors="replace"
        ) as reader:
            line_no = 1
            while text := reader.read(block_chars) + reader.readline():
                text = text.removesuffix("\n")
                n_lines = text.count("\n") + 1
                yield {
                    "member": member,
                    "first_line_no": line_no,
                    "n_lines": n_lines,
                    "text": text,
                }
                line_no += n_lines


def _verify_checksums(archive: zipfile.ZipFile, members: list[str]) -> None:
    for member in members:
        with archive.open(member) as stream:
            while stream.read(BLOCK_CHARS):
                pass
