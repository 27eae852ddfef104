"""Phrases that occur more often than their parts would by chance.

Only the longest windows are counted: every word opens one, made of itself and the words
that follow, with padding where the sentence part ends. A shorter phrase stands at the
start of as many windows as it has occurrences, so ROLLUP over the window's columns gives
the counts of all shorter phrases, of single words and of the language as sums of longer
ones; the text is never cut into phrases of each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.words import text_slices
from marketlake.sources.tables import materialize

#: Words in a phrase at most, and occurrences it needs.
MAX_WORDS, MIN_COUNT = 3, 10
#: A phrase is dropped if a longer one accounts for this percentage of its occurrences.
COVERED_PERCENT = 50
#: Phrases reported for each language.
TOP = 2000
#: Stands for a language that isn't known.
NO_LANGUAGE = "und"

#: So many of the commonest beginnings of windows are each counted in SPREAD tasks.
COMMON, SPREAD = 256, 64
#: Windows looked at together when rare words are replaced.
PADDED_ROWS = 1 << 17

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))


def count_slice(texts: list[bytes], langs: pa.Array, width: int) -> tuple[pa.Array, list[pa.Array], np.ndarray]:
    """The distinct windows of some texts: their languages, ``width`` columns of words
    ('' is padding) and how often each occurs."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = ~_GAP[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    langs = langs.dictionary_encode()
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1]), 0][: len(texts)])
    key = langs.indices.to_numpy()[np.searchsorted(begins, starts, side="right") - 1].astype(np.int64)
    part = np.cumsum(_BREAK[data], dtype=np.int32)[starts]  # equal for words with no break between them
    size, base = max(1, len(langs.dictionary)), len(words.dictionary) + 1
    codes = np.concatenate([words.indices.to_numpy() + 1, np.zeros(width, np.int32)]).astype(np.int64)
    part = np.concatenate([part, np.full(width, -1)])
    columns = [np.where(part[i : i + len(starts)] == part[: len(starts)], codes[i : i + len(starts)], 0) for i in range(width)]
    for column in columns:
        if size > (1 << 62) // base:  # number the keys anew before they outgrow 64 bits
            known, key = np.unique(key, return_inverse=True)
            size = len(known)
        key, size = key * base + column, size * base
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    spelt = pa.concat_arrays([pa.array([""]), words.dictionary])
    owners = np.searchsorted(begins, starts[at], side="right") - 1
    return langs.take(pa.array(owners)).cast(pa.string()), [spelt.take(pa.array(c[at])) for c in columns], counts


def count_windows(docs: DataFrame, width: int = MAX_WORDS, common: tuple[str, ...] = ()) -> DataFrame:
    """Windows of ``docs`` (text, lang), added up for each slice of texts, as ``window`` and n.

    A window is one short text: all words but the last and the encoded language, joined by
    spaces, then a line break and the last word. The part before the break is its start;
    starts in ``common`` get one of SPREAD numbers as a further word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            langs, columns, counts = count_slice(texts, part.column("lang"), width)
            for i in range(0, len(counts), 1 << 16):
                lang, *words, last = (c.slice(i, 1 << 16) for c in (langs, *columns))
                start = pc.binary_join_element_wise(*words, lang, " ")
                if common:
                    at = pc.is_in(start, pa.array(common, pa.string()))
                    share = pa.array([f" {zlib.crc32(w.encode()) % SPREAD}" for w in last.filter(at).to_pylist()], pa.string())
                    start = pc.binary_join_element_wise(start, pc.replace_with_mask(pa.array([""] * len(at)), at, share), "")
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(start, last, "\n"), pa.array(counts[i : i + (1 << 16)])], ["window", "n"])

    rows = docs.select("text", F.url_encode(F.coalesce("lang", F.lit(NO_LANGUAGE))).alias("lang"))
    return rows.mapInArrow(run, "window string, n long")


def pad_rare_words(windows: pa.Table, width: int, min_count: int) -> pa.Table:
    """Replace words that end no phrase of ``min_count`` occurrences by padding, and add up
    what becomes equal. ``windows`` (window, n) holds all windows of each start in it, but for
    numbered starts, of which only the last word may be replaced."""
    rows = windows.group_by("window", use_threads=False).aggregate([("n", "sum")])
    parts, n = pc.split_pattern(rows["window"].combine_chunks(), "\n", max_splits=1), rows["n_sum"].to_numpy()
    starts, last = pc.list_element(parts, 0).dictionary_encode(), pc.list_element(parts, 1)
    start, often = starts.indices.to_numpy(), n >= min_count
    total, kept = (np.bincount(start[rows], n[rows], len(starts.dictionary)).astype(np.int64) for rows in (slice(None), often))
    fields = pc.split_pattern(starts.dictionary, " ")
    *words, lang = (pc.list_element(fields, i) for i in range(width))
    if width > 2:
        rare = (total < min_count) & (pc.list_value_length(fields).to_numpy() == width)
        words[-1] = pc.if_else(pa.array(rare), "", words[-1])
    rest = np.flatnonzero(total - kept)
    at = pa.array(np.concatenate([start[often], rest]))
    words = [*(w.take(at) for w in words), pa.concat_arrays([last.filter(pa.array(often)), pa.array([""] * len(rest), pa.string())])]
    names = ["lang", *(f"w{i + 1}" for i in range(width))]
    padded = pa.table([lang.take(at), *words, pa.array(np.concatenate([n[often], (total - kept)[rest]]))], [*names, "n"])
    return padded.group_by(names, use_threads=False).aggregate([("n", "sum")]).select([*names, "n_sum"]).rename_columns([*names, "n"])


def count_phrases(docs: DataFrame, width: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of one to ``width`` words with ``min_count`` occurrences or more: lang,
    words (an array, empty for the count of all words of a language) and n.

    Most windows are too rare to be phrases. All windows with the same start lie together,
    so rare words at their end can give way to padding, and little is left for ROLLUP to sum.
    Only the commonest starts are divided over SPREAD tasks. Which ones those are is
    estimated from one text in a hundred; it decides where a window is counted, not how often.
    """
    names = [f"w{i + 1}" for i in range(width)]
    start = F.substring_index("window", "\n", 1)
    sample = count_windows(docs.where(F.pmod(F.xxhash64("text"), F.lit(100)) == 0), width).groupBy(start.alias("start")).count()
    common = tuple(r["start"] for r in sample.orderBy(F.desc("count"), "start").limit(COMMON).collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += batch.num_rows
            if n_held >= PADDED_ROWS:
                table = pa.Table.from_batches(held)
                place = table["place"].to_numpy()
                whole = int(np.flatnonzero(place == place[-1])[0])  # the last start may go on
                if whole:
                    yield from pad_rare_words(table.slice(0, whole), width, min_count).to_batches()
                open_ = table.slice(whole).group_by(["window", "place"], use_threads=False).aggregate([("n", "sum")])
                open_ = open_.select(["window", "n_sum", "place"]).rename_columns(["window", "n", "place"])
                held, n_held = open_.to_batches(), 0
        if held:
            yield from pad_rare_words(pa.Table.from_batches(held), width, min_count).to_batches()

    together = count_windows(docs, width, common).repartition(start).withColumn("place", F.xxhash64(start)).sortWithinPartitions("place")
    padded = together.mapInArrow(run, f"lang string, {', '.join(f'{n} string' for n in names)}, n long").groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = padded.rollup("lang", *names).agg(F.sum("n").alias("n"))
    words = F.filter(F.array(*names), lambda w: w.isNotNull())  # NULL: summed over
    whole = ~F.exists(words, lambda w: w == "") & F.col("lang").isNotNull()
    frequent = summed.where((F.col("n") >= min_count) | F.col("w1").isNull()).where(whole)
    return frequent.select(F.url_decode("lang").alias("lang"), words.alias("words"), "n")


def score_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The phrases of each language whose words belong together most, from ``counts`` as
    count_phrases() gives them; see mine_phrases()."""
    text = F.concat_ws(" ", "words")
    known = counts.where("size(words) > 0").select("lang", text.alias("phrase"), "words", "n")
    phrases = known.where("size(words) > 1").withColumnRenamed("n", "a")

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer = phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    )

    cut = F.expr("transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS left, array_join(slice(words, k + 1, size(words)), ' ') AS right))")
    cuts = open_.select("lang", "phrase", "a", F.inline(cut))
    part = known.select("lang", "phrase", "n")
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr(  # exact: the products pass 64 bits
        "(cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0)) * 1000000BD) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))"
    )
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("size(words) = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def mine_phrases(
    docs: DataFrame, width: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The phrases of two to ``width`` words of each language whose words belong together most.

    A phrase with ``a`` occurrences is cut in two where its parts explain it best: its
    score is the least 1,000,000 * a * a / (l * r), rounded down, with ``l`` and ``r`` the
    occurrences of the parts. Phrases of which a longer one has ``covered_percent`` or more
    are left out. Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score for the ``top`` of each language.

    Letter case of A-Z doesn't count, and no phrase reaches across punctuation or a line
    break. NULL texts have no words, and repeated rows count as often as they occur.
    """
    return score_phrases(materialize(count_phrases(docs, width, min_count), "phrases"), covered_percent, top)


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language among the documents in ``folder``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
