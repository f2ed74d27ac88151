"""Read and write a tokenized corpus in parallel as compressed binary files.

A corpus directory contains ``files/*.pfor`` and a Parquet ``manifest`` table with each file's name
and starting token offset. Each file stores whole documents in these little-endian sections:

1. the header: ``MAGIC``, the document count and the block count;
2. one entry per document: its id, an id validity flag and its token count;
3. the block index: the start offset of each block;
4. the blocks, as described in ``pfor``.

Spark commits the manifest last, and readers open only the files it lists, so partial files left by
a failed executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from offerlens.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    text_slices,
    unpack_binary,
)
from offerlens.llm.frames import workspace
from offerlens.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from offerlens.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, WordEncoder
from offerlens.sources import folders

MAGIC = b"TOKPFOR1"
FILE_HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("n_documents", "<i8"), ("n_blocks", "<i8")]
)
DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")]
)
BLOCK_START_DTYPE = np.dtype("<i8")

TOKENS_PER_FILE = 1 << 22
TOKENS_PER_STEP = 1024 * BLOCK_SIZE


@dataclass(frozen=True)
class TokenFile:
    """The document entries, block index and compressed blocks of a token file."""

    documents: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> TokenFile:
        """Build a file by compressing the documents' token ids. ``token_ids`` must not be empty."""
        documents = np.zeros(len(doc_ids), DOCUMENT_ENTRY_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets)
        chunk_starts = range(0, len(token_ids), TOKENS_PER_STEP)
        blocks, sizes = zip(
            *(
                encode_blocks(token_ids[start : start + TOKENS_PER_STEP])
                for start in chunk_starts
            )
        )
        block_starts = lengths_to_offsets(np.concatenate(sizes))[:-1].astype(
            BLOCK_START_DTYPE
        )
        return cls(documents, block_starts, np.concatenate(blocks))

    @classmethod
    def parse(cls, content: bytes) -> TokenFile:
        """Parse the sections of a file without decoding any blocks."""
        magic, n_documents, n_blocks = np.frombuffer(content, FILE_HEADER_DTYPE, 1)[0]
        if magic != MAGIC:
            raise ValueError("Not a token file.")
        documents = np.frombuffer(
            content, DOCUMENT_ENTRY_DTYPE, n_documents, FILE_HEADER_DTYPE.itemsize
        )
        index_offset = FILE_HEADER_DTYPE.itemsize + documents.nbytes
        block_starts = np.frombuffer(content, BLOCK_START_DTYPE, n_blocks, index_offset)
        blocks = np.frombuffer(
            content, np.uint8, offset=index_offset + block_starts.nbytes
        )
        return cls(documents, block_starts, blocks)

    def __bytes__(self) -> bytes:
        header = np.array(
            [(MAGIC, len(self.documents), len(self.block_starts))], FILE_HEADER_DTYPE
        )
        return b"".join([header, self.documents, self.block_starts, self.blocks])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        values = decode_blocks(
            self.blocks, self.block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)]
        )
        return values[start % BLOCK_SIZE :][: stop - start].astype(ID_TYPE, copy=False)


def write_corpus(
    docs: DataFrame,
    path: str,
    encoder: WordEncoder,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the tokens by ascending ``doc_id``.

    Null or empty text is written as just ``eos_id``. Null document ids sort last, and ties are
    broken by a hash of the text; duplicate rows are preserved. Other columns are ignored. Empty
    input produces a corpus with no token files. The writer rolls over to a new file after the
    first slice of documents that brings the current one to ``tokens_per_file``. ``path`` must be
    on a file system that pyarrow can access from the executors, and must not already contain a
    corpus.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a corpus.")
    uri = folders.to_uri(spark, f"{path}/files")
    encoder, slice_bytes = encoder.for_job(spark), min(
        ENCODING_SLICE_BYTES, tokens_per_file
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                token_ids = pack_binary(*encoder(batch["text"][row_slice], eos_id))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": token_ids}
                )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, (fs, directory) = TaskContext.get(), FileSystem.from_uri(uri)
        fs.create_dir(directory)
        for file_index, rows in enumerate(
            coalesce_batches(encode_batches(batches), 4 * tokens_per_file)
        ):
            token_ids, offsets = unpack_binary(rows["ids"], ID_TYPE)
            file_name = f"{task_context.partitionId():07}-{file_index:06}-{task_context.taskAttemptId()}.pfor"
            with fs.open_output_stream(f"{directory}/{file_name}") as stream:
                stream.write(bytes(TokenFile.of(rows["doc_id"], token_ids, offsets)))
            yield pa.record_batch(
                {
                    "part": [task_context.partitionId()],
                    "file": [file_name],
                    "n_tokens": [len(token_ids)],
                }
            )

    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    keyed_docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with workspace(spark) as store:
        files = store(
            sorted_docs.mapInArrow(write_files, "part long, file string, n_tokens long")
        )
        _with_start_offsets(files).write.parquet(f"{path}/manifest")


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's starting token offset.

    Uses a two-level prefix sum, so the unpartitioned window processes only one row per task.
    """

    def count_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", count_preceding_tokens(Window.orderBy("part")).alias("part_start")
    )
    start = col("part_start") + count_preceding_tokens(
        Window.partitionBy("part").orderBy("file")
    )
    return files.join(partitions, "part").select(
        "file", start.alias("start"), "n_tokens"
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` is a binary column of packed
    ``ID_TYPE`` values.
    """
    uri = folders.to_uri(spark, f"{path}/files")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_stream(f"{directory}/{entry['file']}") as stream:
                    token_file = TokenFile.parse(stream.readall())
                yield from _iter_document_batches(token_file, entry["start"])

    manifest = spark.read.parquet(folders.literal(f"{path}/manifest"))
    n_tasks = max(1, min(manifest.count(), 4 * spark.sparkContext.defaultParallelism))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartition(n_tasks).mapInArrow(read_files, schema)


def _iter_document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    lengths = token_file.documents["n_tokens"].astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    for row_slice in slice_by_size(lengths, TOKENS_PER_STEP):
        entries = token_file.documents[row_slice]
        token_ids = token_file.ids(offsets[row_slice.start], offsets[row_slice.stop])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": file_start + offsets[row_slice],
                "n_tokens": lengths[row_slice],
                "ids": pack_binary(token_ids, lengths_to_offsets(lengths[row_slice])),
            }
        )
