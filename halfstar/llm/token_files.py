"""Store a tokenized corpus as seekable Zstandard files with one frame per document.

Each frame holds a document's little-endian token IDs. File metadata records the token ID width
and each frame's document ID. A `manifest` table in the same directory lists the files in order and
is written last. Each task attempt uses unique filenames, and only attempts that Spark commits
appear in the manifest, so failed or retried tasks can't corrupt the corpus.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from halfstar.concurrency import shuffle_partitions
from halfstar.llm.batches import run_offsets, to_binary
from halfstar.llm.seekable import SeekableReader, SeekableWriter
from halfstar.llm.staging import stage, with_start_offsets, write_step
from halfstar.llm.tokens import Vocabulary, encodable_text
from halfstar.sources import files

_BATCHES_PER_FILE = 256
_BYTES_PER_READ = 4 << 20
_OWNER = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_WRITTEN = "name string, n_documents bigint, n_tokens bigint, lowest_id bigint, highest_id bigint"
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_Encoded = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def write_token_files(
    documents: DataFrame, path: str, vocabulary: Vocabulary, end_id: int, level: int = 1
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the tokens to `path` in `doc_id` order.

    Returns the manifest. `path` must be a new directory on a file system that PyArrow can open.

    Null texts are treated as empty and encode to just `end_id`. Null document IDs sort first. Rows
    with duplicate IDs are all written, ordered by a hash of their text. Each text is one frame
    regardless of length, and must fit in worker memory. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files.make_folder(spark, path)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        documents.select(col("doc_id").cast("bigint"), encodable_text())
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(shuffle_partitions(spark), *sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(_write_partition, _uri(spark, path), vocabulary, end_id, level)
    file_stats = stage(sorted_df.mapInArrow(write, _WRITTEN))
    manifest_df = with_start_offsets(file_stats.rows, ["name"], "n_tokens")
    file_stats.discard()
    return write_step(manifest_df, files.join(path, "manifest"))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents in `path`. If `doc_ids` is given, read only those documents' frames.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` as
    little-endian 32-bit integers. A frame checksum mismatch fails the job.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    manifest_df = spark.read.parquet(files.join(path, "manifest"))
    partitioned_df = manifest_df.repartitionByRange(shuffle_partitions(spark), "name")
    return partitioned_df.mapInArrow(
        partial(_read_files, _uri(spark, path), wanted), _DOCUMENTS
    )


def _uri(spark: SparkSession, path: str) -> str:
    return files.get_qualified_uri(spark, path).replace("s3a://", "s3://", 1)


def _write_partition(
    uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    task = TaskContext.get()
    encoded = vocabulary.encode(batches, end_id)
    for file_idx, first_batch in zip(count(), encoded):
        name = (
            f"tokens-{task.partitionId():07d}-{file_idx:05d}-{task.taskAttemptId()}.zst"
        )
        with file_system.open_output_stream(f"{path}/{name}", None, 1 << 20) as file:
            file_batches = chain([first_batch], islice(encoded, _BATCHES_PER_FILE - 1))
            stats = _write_frames(SeekableWriter(file, level), file_batches)
        yield pa.RecordBatch.from_pylist([{"name": name, **stats}])


def _write_frames(writer: SeekableWriter, encoded: _Encoded) -> dict[str, int]:
    doc_index, n_tokens, width = [], 0, 0
    for batch, ids, lengths in encoded:
        for doc_tokens in np.split(ids, np.cumsum(lengths[:-1])):
            writer.write(doc_tokens.tobytes())
        columns = batch["doc_id"].fill_null(0), batch["doc_id"].is_null()
        doc_index.append(np.rec.fromarrays(list(map(np.asarray, columns)), _OWNER))
        n_tokens = n_tokens + len(ids)
        width = ids.itemsize
    doc_index = np.concatenate(doc_index)
    writer.finish(bytes([width]) + doc_index.tobytes())
    return {
        "n_documents": len(doc_index),
        "n_tokens": n_tokens,
        "lowest_id": doc_index["doc_id"].min(),
        "highest_id": doc_index["doc_id"].max(),
    }


def _read_files(
    uri: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        min_id = entry["lowest_id"]
        max_id = entry["highest_id"]
        if wanted is None or np.any((min_id <= wanted) & (wanted <= max_id)):
            with file_system.open_input_file(f"{path}/{entry['name']}") as file:
                yield from _read_frames(
                    SeekableReader(file, file.size()), entry["start"], wanted
                )


def _read_frames(
    reader: SeekableReader, token_offset: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    metadata = reader.note()
    width = metadata[0]
    doc_index = np.frombuffer(metadata, _OWNER, offset=1)
    offsets = run_offsets(reader.sizes)
    selected = np.arange(len(doc_index))
    if wanted is not None:
        selected = selected[
            np.isin(doc_index["doc_id"], wanted) & ~doc_index["is_null"]
        ]
    # Coalesce adjacent frames into reads of bounded size.
    is_boundary = (np.diff(selected) > 1) | (
        np.diff(offsets[selected] // _BYTES_PER_READ) > 0
    )
    for run in filter(len, np.split(selected, np.flatnonzero(is_boundary) + 1)):
        ids = np.frombuffer(b"".join(reader.frames(run[0], run[-1] + 1)), f"<u{width}")
        n_tokens = reader.sizes[run] // width
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_index["doc_id"][run], mask=doc_index["is_null"][run]
                ),
                "start": token_offset + offsets[run] // width,
                "n_tokens": n_tokens,
                "ids": to_binary(ids.astype("<u4"), n_tokens),
            }
        )
