"""Quality rules on repetition: how much of a text lies in word sequences or lines
that the same text holds before.

Boilerplate, keyword lists and machine-made filler repeat themselves. For several
sequence lengths a rolling hash over the words finds the sequences that occur again,
and the share of the text's characters they cover is held against a limit per
length; longer sequences get lower limits, as they repeat by chance less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.words import Words, mix, ngrams, split_words, text_slices

#: Largest allowed share of characters inside repeated sequences, by words in the sequence.
SEQUENCE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest allowed share of the bytes in lines that repeat an earlier line.
LINE_LIMIT = 0.20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " dup_line_share double, worst_sequence int,"
    " worst_sequence_share double, base_failed boolean, kept boolean"
)


def _covered(words: Words, starts: np.ndarray, n: int) -> np.ndarray:
    """True for each word inside one of the sequences of n words at ``starts``."""
    change = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_sequences(words: Words, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length n: words inside sequences of n words that their text holds twice
    or more, first without, then with the first occurrence.

    A sequence can repeat only where its shorter beginning repeats, so after the
    shortest length few places are left to look at.
    """
    places = np.arange(len(words.starts))
    own = mix(words.text.astype(np.uint64) + np.uint64(1))
    for n in sorted(lengths):
        places = places[places + n <= words.first[words.text[places] + 1]]
        keys = ngrams(words.hashes, n)[places] ^ own[places]
        order = np.argsort(keys, kind="stable")
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = keys[order[1:]] == keys[order[:-1]]
        later, every = places[order[same[:-1]]], places[np.sort(order[same[:-1] | same[1:]])]
        yield n, _covered(words, later, n), _covered(words, every, n)
        places = every


def _lines(text: bytes) -> tuple[int, int, int]:
    """Lines equal to an earlier one, the bytes of all lines, and the bytes of those
    repeated. Lines without a word don't count."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    once = set(lines)
    size = sum(map(len, lines))
    if len(once) == len(lines):
        return 0, size, 0
    return len(lines) - len(once), size, size - sum(map(len, once))


def measure(texts: list[bytes], limits: dict[int, float] = SEQUENCE_LIMITS) -> dict[str, np.ndarray]:
    """All measures and the verdict for each text, as one array per column."""
    words, n_texts = split_words(texts), len(texts)
    total = lambda values, text=words.text: np.bincount(text, values, n_texts).astype(np.int64)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = points[words.ends] - points[words.starts]
    ends = np.cumsum([len(t) + 1 for t in texts])
    symbols = np.searchsorted(ends, np.flatnonzero(SYMBOLS[words.data]), side="right")
    lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 3)
    n_words, word_chars = np.diff(words.first), total(chars)

    worst, worst_share = np.zeros(n_texts, np.int32), np.zeros(n_texts)
    passed, repeat_words = np.ones(n_texts, bool), np.zeros(n_texts, np.int64)
    for n, later, every in repeated_sequences(words, [*{*limits, 8}]):
        if n == 8:
            repeat_words = total(every)
        if n in limits:
            share = total(chars * later) / np.maximum(word_chars, 1)
            passed &= share <= limits[n]
            more = share > worst_share
            worst[more], worst_share[more] = n, share[more]
    line_share = lines[:, 2] / np.maximum(lines[:, 1], 1)
    passed &= line_share <= LINE_LIMIT
    failed = (n_words < 20) | (100 * repeat_words > 30 * n_words)
    values = (
        n_words, word_chars, np.bincount(symbols, minlength=n_texts), lines[:, 0], repeat_words,
        line_share, worst, worst_share, failed, passed & ~failed,
    )
    return dict(zip([c.split()[0] for c in MEASURES.split(",")], values, strict=True))


def rate_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict for every row of ``docs``: its key and the columns of MEASURES.

    A text fails at once with under 20 words, or with over 30 % of its words in
    sequences of eight that it holds twice. Otherwise it is kept unless repeated
    sequences or lines cover more than their limits. NULL and empty texts have zero
    everywhere and are not kept. Every row gets a row, repeated keys too.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = {k: pa.array(v) for k, v in measure(texts).items()}
            yield pa.RecordBatch.from_pydict({"key": part.column("key"), **found})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(rate, f"key {kind}, {MEASURES}").withColumnRenamed("key", key)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes the rules."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(measure(texts)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document in ``folder``."""
    return rate_repetition(spark.read.parquet(f"{folder}/documents.parquet"))
