"""Token ids in Arrow files that a training loop can map into memory.

All documents, each closed by an end id, form one stream of ids in ascending order of
their keys. A file holds a stretch of that stream as sequences of equal length: its
record batches have two fixed-size-list columns, ``ids`` and ``mask`` (1: an id, 0:
padding behind the last one), and the same number of sequences in every batch but the
last. So any sequence is found by arithmetic and read without copying. A second file
beside it lists the documents and where each begins.

Ids take two bytes where the vocabulary allows it, and the mask one bit for each id.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.sources.tables import new_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256

#: Words remembered by a worker; beyond that it starts anew.
MEMORY = 1_000_000


class WordEncoder(dict):
    """Token ids of white-space separated words, as bytes, each tokenized once.

    This tokenizer drops white space and never joins across it, so a text's ids are
    those of its words in a row. Words of small letters, with or without closing
    punctuation, need no normalising and go straight to the tokenizer's BPE model; all
    others take its whole path.
    """

    PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)")

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.kind, self.code = (pa.uint16(), "H") if small else (pa.uint32(), "I")
        self.model, self.letters = self.tokenizer.model, {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.symbols = {c: as_bytes(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}

    def _letters(self, letters: str) -> bytes:
        ids = self.letters.get(letters)
        if ids is None:
            symbols = letters if letters.isascii() else letters.translate(self.symbols)
            ids = self.letters[letters] = self._pack([t.id for t in self.model.tokenize(symbols)])
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self.PLAIN.fullmatch(text.lower())
        if plain and "İ" not in text:
            ids = self._letters(plain[1]) + (self[plain[2].encode()] if plain[2] else b"")
        else:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        if len(self) > MEMORY:
            self.clear()
            self.letters.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), self.code)


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(tokenizer_file)


class TokenFileWriter:
    """Appends documents to one file of equal-length sequences. ``length`` is a multiple of 8."""

    def __init__(self, path: str, length: int, kind: pa.DataType) -> None:
        self.length, self.size = length, length * BATCH_SEQUENCES
        self.files, path = pa.fs.FileSystem.from_uri(path)
        self.path = path
        self.files.create_dir(os.path.dirname(path), recursive=True)
        lists = {"ids": pa.list_(kind, length), "mask": pa.list_(pa.uint8(), length // 8)}
        self.schema = pa.schema([pa.field(k, v) for k, v in lists.items()], {"sequence_length": str(length)})
        self.out = self.files.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0
        self.docs: list[tuple] = []

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        values = np.zeros(rows * self.length, self.schema.field("ids").type.value_type.to_pandas_dtype())
        values[: len(ids)] = ids
        mask = np.packbits(np.arange(len(values)) < len(ids), bitorder="little")
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), type=f.type) for v, f in zip((values, mask), self.schema, strict=True)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def add(self, key: object, ids: np.ndarray) -> None:
        self.docs.append((key, self.n_tokens, len(ids)))
        self.n_tokens += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.size:
            ids = np.concatenate(self.waiting)
            full = len(ids) // self.size * self.size
            for i in range(0, full, self.size):
                self._write(ids[i : i + self.size])
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def close(self, key_type: pa.DataType) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.writer.close()
        self.out.close()
        keys, starts, counts = zip(*self.docs, strict=True)
        index = pa.table({"doc_id": pa.array(keys, key_type), "start": pa.array(starts, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        with self.files.open_output_stream(self.path + ".docs") as out, pa.ipc.new_file(out, index.schema) as writer:
            writer.write_table(index)


class TokenFile:
    """Random access to a token file; a local one is mapped, not read."""

    def __init__(self, path: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(path)
        local = isinstance(files, pa.fs.LocalFileSystem)
        open_ = pa.memory_map if local else files.open_input_file
        self.batches = pa.ipc.open_file(open_(path))
        self.length = int(self.batches.schema.metadata[b"sequence_length"])
        self.docs = pa.ipc.open_file(open_(path + ".docs")).read_all()
        self._batch = lru_cache(maxsize=2)(self.batches.get_batch)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of sequence i and its mask, eight ids to a byte from the lowest bit up, as
        views of the file."""
        batch, row = self._batch(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        return tuple(batch.column(c)[row].values.to_numpy() for c in ("ids", "mask"))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on, a view unless they span batches."""
        size, parts = self.length * BATCH_SEQUENCES, []
        while count:
            values = self._batch(start // size).column("ids").flatten().to_numpy()
            parts.append(values[start % size : start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files in ``folder`` and return their list:
    path, first_doc, n_docs, n_tokens, and start, the ids in all files before.

    A NULL or empty text gives the end id alone. Every task writes a file under a new
    name, and only files of tasks that ended well get into the list, which is stored as
    ``files.parquet``; a repeated task leaves an unlisted file at most.
    """
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    key = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = load_encoder(tokenizer_file), None, None
        path = f"{folder}/part-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            keys = batch.column("doc_id")
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                if writer is None:
                    writer, first = TokenFileWriter(path, length, encoder.kind), keys[i : i + 1]
                writer.add(keys[i].as_py(), np.append(encoder.encode(text.as_py() or b""), np.uint16(end_id)))
        if writer:
            writer.close(first.type)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), first, pa.array([len(writer.docs)]), pa.array([writer.n_tokens])],
                ["path", "first_doc", "n_docs", "n_tokens"],
            )

    rows.mapInArrow(run, f"path string, first_doc {key}, n_docs long, n_tokens long").write.parquet(f"{folder}/files.parquet")
    return list_token_files(docs.sparkSession, folder)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in order, with the number of ids before each. One short row per file."""
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files.parquet")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in ``files``: doc_id, start in the whole stream, n_tokens and the
    crc32 of its ids, all read back from the files."""
    key = files.schema["first_doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(path)
                starts, counts = (file.docs.column(c).to_numpy() for c in ("start", "n_tokens"))
                crc = [zlib.crc32(file.tokens(s, n).astype("<u4")) for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [file.docs.column("doc_id").combine_chunks(), pa.array(starts + before), pa.array(counts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write every document in ``folder`` to token files, read them back and return the
    place, length and checksum of each document's ids."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, new_output_folder(spark, "tokens"), tokenizer_file))
