"""Compact token files: ids are ranked by frequency, then encoded in one to four bytes each.

Documents form a single stream ordered by `doc_id`. Each file holds a contiguous segment of that
stream and is named after the offset of its first token, so file names sort in stream order. All
numbers are little-endian:

    file    `MAGIC`, u32 count, that many u32 token ids by descending frequency, frames
    frame   i64 first token offset, u32 document count, u32 token count, u32 data byte count,
            u32 CRC-32 of the body, body
    body    per document i64 id, u8 has-id flag, u32 token count; control bytes; data bytes

The control and data bytes hold the token ranks, encoded with `flagfall.llm.varint`.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flagfall.errors import InputError
from flagfall.llm import varint
from flagfall.llm.arrays import sizes_to_offsets, pack, run_offsets, unpack
from flagfall.llm.frames import select_key_and_text, staged
from flagfall.llm.task_files import create_file, list_files, open_file
from flagfall.llm.tasks import iter_blocks, map_batches
from flagfall.llm.tokenizing import BlockTokenizer
from flagfall.storage.files import HadoopFileSystem, replacing
from flagfall.storage.scratch import drop_materialized

MAGIC = b"FFTOKEN1"
_FILE_HEADER = struct.Struct("<8sI")
_FRAME_HEADER = struct.Struct("<qIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
# Large text blocks have fewer distinct words to encode relative to their size.
_TEXT_BLOCK_BYTES = 16 << 20
_FRAME_BYTES = 1 << 19


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and overwrite `folder` with the token files.

    Ranks use exact counts over all documents, with ties broken by the smaller id. Null or empty
    text produces only `end_id`. Rows that share an id are all written in a deterministic order,
    and null ids sort last. Empty input produces an empty folder. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    dtype = np.min_scalar_type(n_ids - 1)
    definition = spark.sparkContext.broadcast(tokenizer.to_str())
    sorted_docs = select_key_and_text(docs).select("key.*", "text")
    sorted_docs = sorted_docs.sort(F.asc_nulls_last("doc_id"), "text_hash").select(
        "doc_id", "text"
    )
    tokens = staged(
        map_batches(
            sorted_docs,
            partial(_tokenize, definition, end_id, dtype),
            "doc_id long, part int, offset long, n_tokens long, ids binary",
        ),
        "tokens",
    )

    partial_counts = map_batches(
        tokens.select("ids"), partial(_count_tokens, dtype, n_ids), "id long, n long"
    )
    # Safe to collect: one row per vocabulary id, regardless of corpus size.
    total_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    by_rank = total_counts.sort_by([("n", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()

    # One row per partition of the sorted texts, so the global window and broadcast stay small.
    partition_sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    with_offsets = tokens.join(
        F.broadcast(partition_sizes.select("part", partition_offset.alias("before"))),
        "part",
    ).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
    with replacing(spark, folder) as target:
        filesystem = HadoopFileSystem(spark, target)
        filesystem.make_folder(target)
        write_partition = partial(
            _write_files, filesystem.absolute(target), by_rank.astype("<u4"), dtype
        )
        map_batches(with_offsets, write_partition, "path string").count()
    drop_materialized(tokens)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` is binary: the original token ids as little-endian unsigned 32-bit integers, readable
    with `numpy.frombuffer`. A corrupt file fails the job with an error that includes its path.
    """

    def read_partition(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(path)

    schema_ddl = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        list_files(spark, folder, "*.tokens"), read_partition, schema_ddl
    )


def _tokenize(
    definition: Broadcast,
    end_id: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    tokenizer, block_offset = None, 0
    for block in iter_blocks(batches, "text", _TEXT_BLOCK_BYTES):
        tokenizer = tokenizer or BlockTokenizer(definition.value)
        encoded = tokenizer.encode(block["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy().astype(dtype), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        partition_ids = np.full(len(block), TaskContext.get().partitionId(), np.int32)
        yield block["doc_id"], partition_ids, block_offset + offsets[:-1], np.diff(
            offsets
        ), pack(ids, offsets)
        block_offset += len(ids)


def _count_tokens(
    dtype: np.dtype, n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    counts = np.zeros(n_ids, np.int64)
    for block in iter_blocks(batches, "ids", _FRAME_BYTES):
        counts += np.bincount(unpack(block["ids"], dtype)[0], minlength=n_ids)
    yield np.flatnonzero(counts), counts[counts > 0]


def _iter_contiguous_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield frames of adjacent documents, each with the start offset of its contiguous segment."""
    segment_start = expected_start = None
    for block in iter_blocks(batches, "ids", _FRAME_BYTES):
        starts = block["start"].to_numpy()
        sizes = block["n_tokens"].to_numpy()
        for begin, end in pairwise(
            run_offsets(starts - sizes_to_offsets(sizes)[:-1]).tolist()
        ):
            segment_start = (
                segment_start if starts[begin] == expected_start else int(starts[begin])
            )
            expected_start = starts[end - 1] + sizes[end - 1]
            yield segment_start, block[begin:end]


def _write_files(
    folder: str, by_rank: np.ndarray, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    rank_by_id = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank_by_id[by_rank] = np.arange(len(by_rank))
    for segment_start, frames in groupby(
        _iter_contiguous_frames(batches), key=lambda item: item[0]
    ):
        path = f"{folder}/{segment_start:020}.tokens"
        with create_file(path) as file:
            file.write(_FILE_HEADER.pack(MAGIC, len(by_rank)) + by_rank.tobytes())
            for _, batch in frames:
                file.write(
                    _encode_frame(
                        batch, rank_by_id.take(unpack(batch["ids"], dtype)[0])
                    )
                )
        yield ([path],)


def _encode_frame(batch: pa.RecordBatch, ranks: np.ndarray) -> bytes:
    doc_headers = np.empty(len(batch), _DOCUMENT_DTYPE)
    doc_headers["doc_id"] = batch["doc_id"].fill_null(0)
    doc_headers["has_id"] = batch["doc_id"].is_valid()
    doc_headers["n_tokens"] = batch["n_tokens"]
    control, data = varint.encode(ranks)
    body = b"".join(part.tobytes() for part in (doc_headers, control, data))
    start = batch["start"][0].as_py()
    return (
        _FRAME_HEADER.pack(start, len(batch), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _read_file(path: str) -> Iterator[tuple]:
    with open_file(path) as file:

        def read_exact(size: int) -> bytes:
            if file.tell() + size > file.size():
                raise InputError(f"token file {path} is cut short")
            return file.read(size)

        magic, n_ranks = _FILE_HEADER.unpack(read_exact(_FILE_HEADER.size))
        if magic != MAGIC:
            raise InputError(f"{path} is not a token file")
        by_rank = np.frombuffer(read_exact(4 * n_ranks), "<u4")
        while file.tell() < file.size():
            start, n_documents, n_tokens, n_bytes, checksum = _FRAME_HEADER.unpack(
                read_exact(_FRAME_HEADER.size)
            )
            section_ends = np.cumsum(
                [n_documents * _DOCUMENT_DTYPE.itemsize, varint.control_size(n_tokens)]
            )
            body = read_exact(int(section_ends[-1]) + n_bytes)
            if zlib.crc32(body) != checksum:
                raise InputError(
                    f"token file {path} is damaged before byte {file.tell()}"
                )
            doc_headers, control, data = np.split(
                np.frombuffer(body, np.uint8), section_ends
            )
            doc_headers = doc_headers.view(_DOCUMENT_DTYPE)
            offsets = sizes_to_offsets(doc_headers["n_tokens"])
            ids = by_rank.take(varint.decode(control, data, n_tokens))
            doc_ids = pa.array(
                doc_headers["doc_id"].copy(), mask=~doc_headers["has_id"]
            )
            yield doc_ids, start + offsets[:-1], np.diff(offsets), pack(ids, offsets)
