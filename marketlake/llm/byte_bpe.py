"""Byte-level BPE as a finite-state transducer, built state by state as texts need it.

BPE merges pairs by rank, which seems to need the whole word at once. But the tokens
of a word's beginning only depend on that beginning: they end in the one vocabulary
token that fits behind the tokens before it. So a word can be read byte by byte while
keeping, for each place where a longer token may still start, the tokens that lead
there. What all those paths share is final and is emitted; the longest token bounds
how far back they reach. Each set of open paths is a state. States and transitions are
made when a text first reaches them and then looked up.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import text_slices

#: How texts are cut before merging; given with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces and transitions remembered by a worker; beyond that it starts anew.
MEMORY = 500_000

#: A place where a token may still start: the bytes read since, and the tokens that lead
#: there, of which the first is already emitted (START: none; DONE: makes no difference).
Open = tuple[bytes, tuple[int, ...]]
START, DONE = -1, -2


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], parts_left: int = 1) -> list[bytes]:
    """BPE by its definition: merge the pair of lowest rank until none is left, or only
    ``parts_left`` parts."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > parts_left:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Reads the bytes of one piece of text after the other and emits token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.beginnings = {t[:n] for t in ranks for n in range(len(t))}
        self.halves: dict[int, list[int]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start: tuple[Open, ...] = ((b"", (START,)),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _split(self, token: int) -> list[int]:
        """The two tokens that were merged last to make this one."""
        found = self.halves.get(token)
        if found is None:
            found = self.halves[token] = [self.ranks[p] for p in merge_by_rank(self.tokens[token], self.ranks, 2)]
        return found

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging both tokens' bytes gives just these tokens.

        Undoes their merges from the last one back. The parts that then face each other
        would have been merged, had that come before the merge undone; among equal
        ranks the leftmost comes first.
        """
        if left == START:
            return merge_by_rank(self.tokens[right], self.ranks) == [self.tokens[right]]
        limit = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            latest = max(left, right)
            if len(self.tokens[latest]) == 1:
                return True
            if left > right:
                limit, left = left, self._split(left)[1]
            else:
                limit, right = right + 1, self._split(right)[0]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and what is emitted on the way to it."""
        after: list[Open] = []
        ended: tuple[int, ...] = ()
        for read, path in self.states[state]:
            read += bytes([byte])
            token = self.ranks.get(read)
            if token is not None and not ended:
                pair = path[-1], token
                fits = self.fits.get(pair)
                if fits is None:
                    fits = self.fits[pair] = self._follows(*pair)
                if fits:
                    ended = (*path, token)
            if read in self.beginnings:
                after.append((read, path))
        if not ended:
            raise ValueError("the ranks don't form a BPE vocabulary: no token ends here")
        after.append((b"", ended))
        shared = 1
        shortest = min(len(path) for _, path in after)
        while shared < shortest and all(path[shared] == ended[shared] for _, path in after):
            shared += 1
        first = (ended[shared - 1],) if shared == shortest else (DONE,)
        found = tuple((read, first + path[shared:]) for read, path in after)
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        self.moves[state << 8 | byte] = move = number, ended[1:shared]
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece. A piece that is itself a token is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        if len(self.moves) > MEMORY:
            self._forget()
        state, out = 0, []
        for byte in piece:
            state, emitted = self.moves.get(state << 8 | byte) or self._move(state, byte)
            out += emitted
        return (*out, *self.states[state][-1][1][1:])


class _Pieces(dict):
    """Token ids by piece of text, as little-endian unsigned 32-bit integers."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MEMORY:
            self.clear()
        ids = self.transducer.encode(piece.encode("utf-8", "surrogateescape"))
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class ByteBpe:
    """Encodes and decodes texts by a file of ranks."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        self.transducer = Transducer(ranks)
        self.pieces = _Pieces(self.transducer)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of ids that arrive in blocks. A character whose bytes are spread over
        blocks comes out with the block that completes it; bytes that are no UTF-8 are
        kept as surrogate escapes."""
        characters = codecs.getincrementaldecoder("utf-8")("surrogateescape")
        for block in ids:
            yield characters.decode(b"".join(map(self.transducer.tokens.__getitem__, block.tolist())))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def load(rank_file: str) -> ByteBpe:
    """One coder per worker process and file."""
    return ByteBpe(rank_file)


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and text as small batches of doc_id and ids."""
    coder = load(rank_file)
    for part, texts in text_slices(batches):
        ids = [coder.encode(t.decode("utf-8", "surrogateescape")) for t in texts]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: str, block: int) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids as small batches with the decoded bytes as well."""
    coder = load(rank_file)
    for part, values in text_slices(batches, "ids"):
        texts = []
        for value in values:
            ids = np.frombuffer(value, "<u4")
            pieces = coder.decode(ids[i : i + block] for i in range(0, len(ids), block))
            texts.append("".join(pieces).encode("utf-8", "surrogateescape"))
        columns = [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])


def _fields(rows: DataFrame, names: str) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {names}"


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids``, the token ids as little-endian unsigned
    32-bit integers, in place of the text. A NULL or empty text has no ids."""
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: _encoded(batches, rank_file), _fields(rows, "ids binary"))


def decode_texts(encoded: DataFrame, rank_file: str, block: int = 4096) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes as ``decoded``."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(lambda batches: _decoded(batches, rank_file, block), _fields(rows, "ids binary, decoded binary"))


def recode_texts(docs: DataFrame, rank_file: str, block: int = 4096) -> DataFrame:
    """``docs`` (doc_id, text) encoded and decoded again, as by the two functions above but
    in one Python worker a task, so that its tables are held once."""
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(
        lambda batches: _decoded(_encoded(batches, rank_file), rank_file, block), _fields(rows, "ids binary, decoded binary")
    )


def round_trip_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode every document in ``folder``: number of ids, and digests of the
    ids and of the decoded bytes."""
    rank_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return recode_texts(docs, rank_file).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
