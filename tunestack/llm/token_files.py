"""Token files: documents' token ids in independent Zstandard frames, with a seek table at the end.

A file is, in this order:

* data frames, each the ids of some whole documents one after another as little-endian unsigned
  integers, ended by Zstandard's own content checksum;
* a skippable frame (magic 0x184D2A50) with the document index: bytes per id (u32), number of
  documents (u32), then for each document its doc_id (i64), its frame (u32) and number of ids (u32);
* the seek table of the public seekable Zstandard format (skippable frame, magic 0x184D2A5E): the
  compressed size, size and checksum of each frame, then the number of frames, a flag byte and the
  closing magic 0x8F92EAB1. The checksum is the lower half of the frame content's XXH64.

Any Zstandard reader can decompress a file as a whole; :class:`TokenFile` reads the two tables and
then only the frames of the documents asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import whole_text
from tunestack.llm.tokens import shared_encoder, text_batches
from tunestack.session import materialize, new_work_dir

INDEX_MAGIC, TABLE_MAGIC, CLOSING_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
INDEX_ROW = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("n_tokens", "<u4")])
TABLE_ROW = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FRAME_BYTES = 1 << 20


def _checksum(content: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def open_shared(uri: str):
    """The file system and path of a URI (or plain path), for files that all executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenFileWriter:
    """Writes documents' ids to an open binary stream; ``id_bytes`` is 2 for vocabularies up to 65,536 ids."""

    def __init__(self, stream, id_bytes: int = 4, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self.stream, self.id_type, self.frame_bytes = stream, np.dtype(f"<u{id_bytes}"), frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.waiting, self.size, self.index, self.frames = [], 0, [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.index.append((doc_id, len(self.frames), len(ids)))
        self.waiting.append(ids.astype(self.id_type).tobytes())
        self.size += len(self.waiting[-1])
        if self.size >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        content = b"".join(self.waiting)
        packed = self.packer.compress(content)
        self.stream.write(packed)
        self.frames.append((len(packed), len(content), _checksum(content)))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        index = struct.pack("<II", self.id_type.itemsize, len(self.index)) + np.array(self.index, INDEX_ROW).tobytes()
        table = np.array(self.frames, TABLE_ROW).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, CLOSING_MAGIC)
        for magic, content in ((INDEX_MAGIC, index), (TABLE_MAGIC, table)):
            self.stream.write(struct.pack("<II", magic, len(content)) + content)


class TokenFile:
    """Reads single documents, or all in order, from a token file opened for random access."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.unpacker = stream, zstandard.ZstdDecompressor()
        stream.seek(0, 2)
        end = stream.tell()
        count, _, closing = struct.unpack("<IBI", self._at(end - 9, 9))
        if closing != CLOSING_MAGIC:
            raise ValueError("not a token file")
        table = end - 9 - count * TABLE_ROW.itemsize
        self.frames = np.frombuffer(self._at(table, count * TABLE_ROW.itemsize), TABLE_ROW)
        self.places = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        id_bytes, docs = struct.unpack("<II", self._at(int(self.places[-1]) + 8, 8))
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.index = np.frombuffer(self._at(int(self.places[-1]) + 16, docs * INDEX_ROW.itemsize), INDEX_ROW)

    def _at(self, place: int, size: int) -> bytes:
        self.stream.seek(place)
        return self.stream.read(size)

    def frame(self, number: int) -> np.ndarray:
        """All ids of a frame; ValueError when its content doesn't match the seek table's checksum."""
        content = self.unpacker.decompress(self._at(int(self.places[number]), int(self.frames["packed"][number])))
        if _checksum(content) != self.frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(content, self.id_type)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for number in range(len(self.frames)):
            ids, at = self.frame(number), 0
            for doc_id, _, n in self.index[slice(*np.searchsorted(self.index["frame"], [number, number + 1]))]:
                yield int(doc_id), ids[at:at + n]
                at += n

    def read(self, doc_id: int) -> np.ndarray:
        """The ids of one document, decompressing its frame only; KeyError when the file doesn't have it."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        if at == len(self.index) or self.index["doc_id"][at] != doc_id:
            raise KeyError(doc_id)
        number = self.index["frame"][at]
        first = int(np.searchsorted(self.index["frame"], number))
        start = int(self.index["n_tokens"][first:at].sum(dtype=np.int64))
        return self.frame(int(number))[start:start + int(self.index["n_tokens"][at])]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write token files to ``folder``, documents in ascending order of doc_id.

    ``end_id`` follows each document. Returns one row for each file: file, first_doc_id, n_docs,
    n_tokens and start (the ids in all files before it). A null text counts as empty; doc_ids have
    to be unique; an empty table gives no file. Files carry random names, and the returned rows name
    those of successful tasks only, so repeated and speculative tasks do no harm.
    """
    def write(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for table in tables:
            if writer is None and len(table):
                encoder = shared_encoder(tokenizer)
                files, path = open_shared(folder)
                files.create_dir(path, recursive=True)
                first = table["doc_id"][0].as_py()
                name = f"{first:020d}-{uuid.uuid4().hex}.tok.zst"
                stream = files.open_output_stream(f"{path}/{name}", compression=None)
                writer = TokenFileWriter(stream, 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4)
                n_tokens, end = 0, np.array([end_id], "<u4").tobytes()
            for ids, texts in text_batches(table):
                for doc_id, raw in zip(ids, encoder.encode(texts)):
                    writer.add(doc_id, np.frombuffer(raw + end, "<u4"))
                    n_tokens += len(raw) // 4 + 1
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({
                "file": [f"{folder}/{name}"], "first_doc_id": [first], "n_docs": [len(writer.index)], "n_tokens": [n_tokens]})

    ordered = docs.select("doc_id", whole_text(docs).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(write, "file string, first_doc_id long, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """What token files hold: doc_id, start (ids of all documents before it), n_tokens and their CRC-32."""
    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for file, start in zip(table["file"].to_pylist(), table["start"].to_pylist()):
                system, path = open_shared(file)
                rows = []
                with system.open_input_file(path) as stream:
                    for doc_id, ids in TokenFile(stream):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A stated number of partitions isn't coalesced, as one of few rows would be.
    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write token files below the shared checkpoint folder and describe each document as read back from them."""
    return read_token_files(write_token_files(docs, tokenizer, new_work_dir(docs.sparkSession, "token-files"), end_id))
