"""Token-id files with fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary. A file is a row of blocks
of BLOCK ids, each packed on its own and followed by a line feed, so block k starts
at byte k * (packed block size + 1) and any id can be read without the others. A
footer lists the documents: their identifiers, a flag for null identifiers and
their numbers of ids. Files are written through Spark's own committer, so a lost
executor leaves no half-written file, and to any store that Spark can reach.

Defined results: a null or empty text has the end id alone; documents are in
ascending order of their identifier (64-bit integers), null first; repeated rows are
written as often as they occur. No other columns are read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch
from reachgrid.llm.token_ids import text_encoder, tokenizer_path
from reachgrid.llm.words import blocks

BLOCK = 1 << 16
#: Last bytes of a file, before the line feed: documents, ids, bits an id, mark.
_TAIL = "<QQI4s"
_MARK = b"IDS1"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack_ids(data: bytes | memoryview, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :bits] = each
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def _packed_size(n: int, bits: int) -> int:
    return (n * bits + 7) // 8


class TokenFile:
    """Random access to the ids in the bytes of one file."""

    def __init__(self, data: bytes | memoryview):
        self._data = memoryview(data)
        self.n_docs, self.n_ids, self.bits, mark = struct.unpack(_TAIL, self._data[-struct.calcsize(_TAIL) - 1:-1])
        if mark != _MARK:
            raise ValueError("not a token-id file")
        at = len(self._data) - 1 - struct.calcsize(_TAIL) - 17 * self.n_docs
        self.doc_ids = np.frombuffer(self._data, "<i8", self.n_docs, at)
        self.lengths = np.frombuffer(self._data, "<i8", self.n_docs, at + 8 * self.n_docs)
        self.no_id = np.frombuffer(self._data, np.uint8, self.n_docs, at + 16 * self.n_docs).astype(bool)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from number ``start`` on; only the blocks that hold them are read."""
        found = []
        for block in range(start // BLOCK, -(-(start + n) // BLOCK)):
            size = min(BLOCK, self.n_ids - block * BLOCK)
            at = block * (_packed_size(BLOCK, self.bits) + 1)
            own = unpack_ids(self._data[at: at + _packed_size(size, self.bits)], self.bits, size)
            found.append(own[max(0, start - block * BLOCK): start + n - block * BLOCK])
        return np.concatenate(found) if found else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to files in folder ``path``, in order of their identifiers."""
    tokenizer = tokenizer_path(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        bits = max(1, (encoder.vocabulary - 1).bit_length())
        held, total, docs_seen = bytearray(), 0, []
        row = lambda data: pa.RecordBatch.from_pydict({"block": pa.array([data], pa.binary())})
        for batch in (b for whole in batches for b in blocks(whole, "text", 2 << 20)):
            lengths = []
            for text in batch.column("text"):
                ids = encoder(text.as_py()) + end
                lengths.append(len(ids) // 4)
                held += ids
                while len(held) >= 4 * BLOCK:
                    yield row(pack_ids(np.frombuffer(bytes(held[:4 * BLOCK]), "<u4"), bits))
                    del held[:4 * BLOCK]
            own = batch.column("doc_id")
            docs_seen.append((own.fill_null(0).to_numpy(), np.array(lengths), own.is_null().to_numpy(zero_copy_only=False)))
            total += sum(lengths)
        if docs_seen:
            if held:
                yield row(pack_ids(np.frombuffer(bytes(held), "<u4"), bits))
            doc_ids, lengths, null = (np.concatenate(c) for c in zip(*docs_seen, strict=True))
            yield row(doc_ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes() + null.astype(np.uint8).tobytes()
                      + struct.pack(_TAIL, len(doc_ids), total, bits, _MARK))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(write, "block binary").select(F.col("block").cast("string")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                file = TokenFile(data.as_buffer())
                start = np.cumsum(file.lengths) - file.lengths
                crc, i = [], 0
                while i < file.n_docs:  # some blocks' worth of documents at a time
                    j = max(i + 1, int(np.searchsorted(start, start[i] + 16 * BLOCK)))
                    own = memoryview(file.ids(int(start[i]), int(file.lengths[i:j].sum()))).cast("B")
                    at = 4 * (start[i:j] - start[i])
                    crc += [zlib.crc32(own[a:b]) for a, b in zip(at, at + 4 * file.lengths[i:j], strict=True)]
                    i = j
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([name] * file.n_docs, pa.string()), "doc_id": pa.array(file.doc_ids, pa.int64(), mask=file.no_id),
                    "start_in_file": pa.array(start, pa.int64()), "n_tokens": pa.array(file.lengths, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    name = F.element_at(F.split("path", "/"), -1)
    docs = Scratch(spark).table(files.select(name.alias("file"), "content").mapInArrow(
        read, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"), "read_back")
    sizes = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # a row per file
    number = F.regexp_extract("file", r"\d+", 0).cast("long")  # as text, part 100000 would precede part 99999
    before = F.sum("n").over(Window.orderBy(number, "file")) - F.col("n")
    return docs.join(sizes.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
