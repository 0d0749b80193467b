"""Token ids of texts, and record files that hold them in order.

A record is a frame around one document: the length of its data and that length's checksum, the
data, and the data's checksum.  The checksums are masked (rotated and shifted), so that a file
of records can itself be stored in a record.  Beside each file lies an index of record offsets,
with which a reader can fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved, worker_cache
from hearth.session import scratch_dir

END_ID = 2
# Words whose ids an encoder remembers: the first that it meets, and so the most frequent.
REMEMBERED = 600_000
LENGTH = struct.Struct("<QI")
CHECK = struct.Struct("<I")
# doc_id, whether it is null, bytes per id.
HEAD = struct.Struct("<q?B")
READ_ROWS = 2000


def default_tokenizer() -> str:
    """The tokenizer file used unless another is named, in the folder $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes texts word by word, for tokenizers that never join what a space separates."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, little-endian, ``width`` bytes each; none for null."""
        out = []
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            known, ids = self.known, {}
            if new := [w for w in set(words) if w not in known]:
                ids = {w: np.array(e.ids, f"<u{self.width}").tobytes()
                       for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
                if len(known) < REMEMBERED:
                    known.update(ids)
            out.append(b"".join([known[w] if w in known else ids[w] for w in words]))
        return out


@worker_cache(1)
def encoder(path: str) -> Encoder:
    """The encoder that the tasks of one Python worker share."""
    return Encoder(path)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, CHECK.pack(masked_checksum(length)), data, CHECK.pack(masked_checksum(data))])


def document_record(doc_id: int | None, ids: bytes, width: int) -> bytes:
    return framed(HEAD.pack(doc_id or 0, doc_id is None, width) + ids)


def next_record(file) -> bytes | None:
    """The data of the record that starts here, or None at the end of the file."""
    if not (start := file.read(LENGTH.size)):
        return None
    size, check = LENGTH.unpack(start)
    if check != masked_checksum(start[:8]):
        raise ValueError("damaged record length")
    data = file.read(size)
    if CHECK.unpack(file.read(CHECK.size))[0] != masked_checksum(data):
        raise ValueError("damaged record")
    return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text), each followed by ``end_id``, to files in ``folder``.

    Returns (part, file, records, tokens): files in ascending order of doc_id, documents without
    one first.  A task that is run again writes a new file; only listed files count.  A null
    text has no id but the end id."""
    tokenizer = tokenizer or default_tokenizer()

    def write(batches):
        encode, store, root = encoder(tokenizer), *FileSystem.from_uri(folder)
        store.create_dir(root)
        end = end_id.to_bytes(encode.width, "little")
        name, offsets, tokens, at = f"{uuid.uuid4().hex}.records", [], 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = encode([text.as_py()])[0] + end
                    doc = doc.as_py()
                    record = document_record(doc, ids, encode.width)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids) // encode.width
        with store.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "file": f"{folder}/{name}", "records": len(offsets), "tokens": tokens}]
            if offsets else [], pa.schema([("part", "int64"), ("file", "string"), ("records", "int64"), ("tokens", "int64")]))

    ordered = docs.select("doc_id", "text").orderBy("doc_id")
    return saved(ordered.mapInArrow(write, "part long, file string, records long, tokens long"), "token-files")


def read_records(file: str, numbers: list[int]):
    """The given records (0, 1, ...) of a file, in the order asked for, by way of its index."""
    store, path = FileSystem.from_uri(file)
    with store.open_input_file(f"{path}.index") as index:
        offsets = np.frombuffer(index.read(), "<u8")
    with store.open_input_file(path) as data:
        for n in numbers:
            data.seek(int(offsets[n]))
            yield parsed(next_record(data))


def parsed(data: bytes) -> tuple[int | None, np.ndarray]:
    doc, missing, width = HEAD.unpack_from(data)
    return None if missing else doc, np.frombuffer(data, f"<u{width}", offset=HEAD.size).astype("<u4")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of all records in ``files`` as write_token_files() lists them.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned 32-bit
    integers."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = saved(files.select("file", F.coalesce(before, F.lit(0)).alias("start")), "token-starts")
    schema = pa.schema([("doc_id", "int64"), ("start", "int64"), ("ids", "binary")])

    def read(batches):
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = FileSystem.from_uri(file)
                rows = []
                with store.open_input_stream(path) as data:
                    while (record := next_record(data)) is not None:
                        doc, ids = parsed(record)
                        rows.append({"doc_id": doc, "start": start, "ids": ids.tobytes()})
                        start += len(ids)
                        if len(rows) == READ_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, files.count())
    return starts.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus to record files, and sum up each document's ids as read back from them."""
    files = write_token_files(documents(spark, folder, "doc_id", "text"), scratch_dir(spark, "tokens"))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
