"""Read and write the token ids of a corpus as Huffman-coded files, sorted by ``doc_id``.

Directory layout (all numbers are little-endian):

- ``codebook.bin``: ``KSHC``, then one byte per token id giving its code length.
- ``part-NNNNN.huff``: segments of whole documents. Each has a header (``_HEADER``), the documents'
  ids and lengths (int64), the bit offset of each block (int64), and the encoded bitstream.
- ``manifest``: a Parquet table with the location of every segment. It is written last, so a
  directory without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, shiftright, xxhash64

from keystride.llm.documents import map_batches, slice_batch_by_bytes, text_or_empty
from keystride.llm.files import open_file, atomic_write
from keystride.llm.huffman import HuffmanCode
from keystride.llm.staging import stage
from keystride.llm.tokenizer import SharedTokenizer
from keystride.plans.scan import OrderedScan, running_sum
from keystride.session import get_shuffle_partitions
from keystride.sources.scratch import (
    get_qualified_uri,
    create_directory,
    temporary_directory,
)

_CODEBOOK = "codebook.bin"
_CODEBOOK_MAGIC = b"KSHC"
_SEGMENT_MAGIC = b"KSHS"
# Magic, CRC-32 of the body, document count, count of leading null-id documents, token ids per block.
_HEADER = struct.Struct("<4sIIII")
_MANIFEST_SCHEMA = "file string, part int, offset long, size long, n_tokens long"
_TOKENIZE_BATCH_BYTES = 32 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 512,
    segment_ids: int = 1 << 20,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids to ``folder``, which must not exist.

    A single Huffman code is built from corpus-wide token frequencies. Each text is tokenized once, and
    only its token ids are shuffled. Null text is treated as empty and produces only ``end_id``. Duplicate
    rows are preserved; null ``doc_id`` values sort first, and ties are broken by a hash of the tokens. A
    document is never split across segments. Empty input produces a directory that reads back as empty.

    Args:
        max_code_bits: maximum code length. The decoding table has ``2 ** max_code_bits`` entries.
        block_ids: number of token ids between bit-offset checkpoints.
        segment_ids: approximate number of token ids a task encodes or decodes at a time.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    vocab_size = tokenizer.encoder.id_count
    id_type = np.dtype(tokenizer.encoder.id_type)
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    uri = create_directory(spark, folder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_bytes = np.array(end_id, id_type).tobytes()
        for chunk in chain.from_iterable(
            slice_batch_by_bytes(batch, "text", _TOKENIZE_BATCH_BYTES)
            for batch in batches
        ):
            ids = tokenizer.encoder.encode_all(chunk["text"].cast(pa.binary()))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": pc.binary_join_element_wise(ids, end_bytes, b""),
                }
            )

    with temporary_directory(spark, "tokens") as temp_dir:
        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        tokens = stage(
            map_batches(texts, tokenize, "doc_id long, ids binary"), f"{temp_dir}/ids"
        )
        code = HuffmanCode.from_counts(
            _count_token_ids(tokens, id_type, vocab_size), max_code_bits
        )
        with atomic_write(uri, _CODEBOOK) as stream:
            stream.write(_CODEBOOK_MAGIC + code.lengths.tobytes())

        write_part = partial(_write_part, uri, code, id_type, block_ids, segment_ids)
        sorted_tokens = tokens.orderBy("doc_id", xxhash64("ids"))
        segments = stage(
            map_batches(sorted_tokens, write_part, _MANIFEST_SCHEMA),
            f"{temp_dir}/segments",
        )
        manifest = OrderedScan(segments, ["part", "offset"]).run(
            segments, {"end": running_sum(col("n_tokens"))}
        )
        manifest.withColumn("start", col("end") - col("n_tokens")).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read the documents in ``folder``, optionally only those overlapping the token range ``[start, end)``.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus) and ``ids``, a binary column of
    little-endian unsigned 32-bit integers. Segments outside the range are not opened, and a corrupt
    segment fails the read.
    """
    uri = get_qualified_uri(spark, folder)
    with open_file(f"{uri}/{_CODEBOOK}") as file:
        if file.read(len(_CODEBOOK_MAGIC)) != _CODEBOOK_MAGIC:
            raise ValueError(f"{folder} holds no token files")
        code = HuffmanCode(np.frombuffer(file.read(), np.uint8))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{segment['file']}") as part_file:
                yield _decode_segment(
                    part_file.read_at(segment["size"], segment["offset"]),
                    code,
                    segment["start"],
                )

    before_end = lit(True) if end is None else col("start") < end
    segments = spark.read.parquet(f"{folder}/manifest").filter(
        before_end & (col("end") > start)
    )
    docs = map_batches(
        segments.repartition(get_shuffle_partitions(spark)),
        decode,
        "doc_id long, start long, ids binary",
    )
    return docs.filter(
        before_end & (col("start") + shiftright(length("ids"), 2) > start)
    )


def _flatten_token_ids(
    batch: pa.RecordBatch, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's token ids as one flat array, along with the token count of each row."""
    rows = batch["ids"].to_pylist()
    return (
        np.frombuffer(b"".join(rows), id_type),
        np.fromiter(map(len, rows), np.int64) // id_type.itemsize,
    )


def _count_token_ids(
    tokens: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chain.from_iterable(
            slice_batch_by_bytes(batch, "ids", 1 << 21) for batch in batches
        ):
            counts += np.bincount(
                _flatten_token_ids(chunk, id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_batches(tokens.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    table = totals.toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    return counts


def _write_part(
    uri: str,
    code: HuffmanCode,
    id_type: np.dtype,
    block_ids: int,
    segment_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a single file and emit one manifest row per segment."""
    chunks = chain.from_iterable(
        slice_batch_by_bytes(batch, "ids", segment_ids * id_type.itemsize)
        for batch in batches
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:05d}.huff"
    segments = []
    with atomic_write(uri, filename) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, lengths = _flatten_token_ids(chunk, id_type)
            offset = stream.tell()
            size = stream.write(
                _encode_segment(chunk["doc_id"], lengths, ids, code, block_ids)
            )
            segments.append(
                dict(
                    file=filename,
                    part=np.int32(partition_id),
                    offset=offset,
                    size=size,
                    n_tokens=len(ids),
                )
            )
    yield pa.RecordBatch.from_pylist(segments)


def _encode_segment(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    code: HuffmanCode,
    block_ids: int,
) -> bytes:
    bits, checkpoints = code.encode(ids, block_ids)
    tables = [doc_ids.fill_null(0).to_numpy(), lengths, checkpoints]
    body = b"".join(table.astype("<i8").tobytes() for table in tables) + bits
    return (
        _HEADER.pack(
            _SEGMENT_MAGIC,
            zlib.crc32(body),
            len(doc_ids),
            doc_ids.null_count,
            block_ids,
        )
        + body
    )


def _decode_segment(segment: bytes, code: HuffmanCode, start: int) -> pa.RecordBatch:
    magic, checksum, doc_count, null_id_count, block_ids = _HEADER.unpack_from(segment)
    body = memoryview(segment)[_HEADER.size :]
    if magic != _SEGMENT_MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"the segment that starts at id {start} is damaged")
    doc_ids, lengths = np.frombuffer(body, "<i8", 2 * doc_count).reshape(2, -1)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    checkpoints = np.frombuffer(
        body, "<i8", -(-offsets[-1] // block_ids), 16 * doc_count
    )
    blocks = code.decode(
        body[16 * doc_count + checkpoints.nbytes :], checkpoints, block_ids
    )
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(blocks, "<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids.astype(np.int64), mask=np.arange(doc_count) < null_id_count
            ),
            "start": start + offsets[:-1],
            "ids": pa.Array.from_buffers(pa.binary(), doc_count, buffers),
        }
    )
