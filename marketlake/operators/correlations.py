"""Which tickers' prices move alike?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_utc_date
from marketlake.operators.marts import daily_return
from marketlake.sources.tables import materialize

#: Peers listed for a ticker, and trading days that two tickers must share to be compared.
PEERS = 5
COMMON_DAYS = 60
#: Tickers in a block, about. A task compares two blocks.
BLOCK_TICKERS = 512
#: Below this share of the sum of squares a variance is worked out again from the values.
DOUBTFUL = 1e-3


def _matrix(histories: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes by ticker and day (0 where there is none) and whether there is one."""
    changes, traded = np.zeros((len(histories), len(days))), np.zeros((len(histories), len(days)))
    for i, (own, values) in enumerate(zip(histories["days"], histories["changes"], strict=True)):
        at = np.searchsorted(days, own)
        changes[i, at], traded[i, at] = values, 1
    return changes, traded


def _exact(one: np.ndarray, others: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of one row with others over their common days; NaN if either is constant there."""
    x, y = np.where(common, one, np.nan), np.where(common, others, np.nan)
    constant = (np.nanmax(x, axis=1) == np.nanmin(x, axis=1)) | (np.nanmax(y, axis=1) == np.nanmin(y, axis=1))
    x, y = (v - np.nanmean(v, axis=1, keepdims=True) for v in (x, y))
    found = np.nansum(x * y, axis=1) / np.sqrt(np.nansum(x * x, axis=1)) / np.sqrt(np.nansum(y * y, axis=1))
    return np.where(constant, np.nan, found)


def _correlate(left: pd.DataFrame, right: pd.DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every ticker on the left with every one on the right,
    NaN where they can't be compared."""
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _matrix(left, days), _matrix(right, days)
    # Less each ticker's median, so that sums of squares stay close to variances.
    a, b = ((v - np.array([[np.median(c)] for c in side["changes"]])) * m for v, m, side in ((x, in_x, left), (y, in_y, right)))
    common = in_x @ in_y.T
    n = np.maximum(common, 1)
    sum_a, sum_b, squares_a, squares_b = a @ in_y.T, in_x @ b.T, (a * a) @ in_y.T, in_x @ (b * b).T
    var_a, var_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
    with np.errstate(all="ignore"):
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(var_a) / np.sqrt(var_b)
        doubtful = (common >= least) & ((var_a <= DOUBTFUL * squares_a) | (var_b <= DOUBTFUL * squares_b))
        for i in np.flatnonzero(doubtful.any(axis=1)):
            at = np.flatnonzero(doubtful[i])
            found[i, at] = _exact(x[i], y[at], (in_x[i] * in_y[at]) > 0)
    found = np.round(np.clip(found, -1, 1), 12) + 0.0
    return common.astype(np.int64), np.where(common >= least, found, np.nan)


def _best(tickers: np.ndarray, peers: np.ndarray, common: np.ndarray, found: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest values in each row; ``peers`` are sorted, so the first of equal ones stays."""
    order = np.argsort(np.where(np.isnan(found), np.inf, -found), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(tickers)), order.shape[1])
    at = order.ravel()
    best = pd.DataFrame({"ticker": tickers[row], "peer": peers[at], "common_days": common[row, at], "correlation": found[row, at]})
    return best[best["correlation"].notna()]


def comoving_tickers(
    ohlc: DataFrame, peers: int = PEERS, common_days: int = COMMON_DAYS, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """For every ticker the ``peers`` others whose daily returns correlate most with its own.

    ``ohlc`` is the warehouse price table. A ticker's latest bar with a close counts for each
    UTC date. Two tickers are compared over exactly the dates that both have, if these are at
    least ``common_days`` and neither's returns are all equal there. Returns ticker, peer,
    common_days and correlation (Pearson's, to twelve decimals); of equal ones the first peer
    in code-point order stays. Returns that aren't finite count as missing.

    No pair is left out, but pairs are never written as rows: tickers are dealt into blocks,
    a task multiplies the matrices of two blocks and reports the best peers of each ticker.
    A ticker has one value a day, so a task's size is bounded by the calendar. The work grows
    with the square of the number of tickers, not with that of bars.
    """
    changes = (
        ohlc.where("T IS NOT NULL AND c IS NOT NULL")
        .groupBy(F.col("T").alias("ticker"), F.unix_date(epoch_ms_to_utc_date(F.col("t_time"))).alias("day"))
        .agg(F.max_by(daily_return(F.col("o"), F.col("c")), "t_time").alias("change"))
        .where(F.abs("change") < float("inf"))
    )
    histories = changes.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("day", "change"))).alias("h"), F.min("change").alias("low"), F.max("change").alias("high")
    )
    histories = histories.where((F.size("h") >= common_days) & (F.col("low") < F.col("high")))
    histories = materialize(histories.select("ticker", F.col("h.day").alias("days"), F.col("h.change").alias("changes")), "returns")
    blocks = histories.count() // block_tickers + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        left, right = (rows[rows["block"] == rows[side].iloc[0]] for side in ("a", "b"))
        if left.empty or right.empty:
            return _best(*[np.zeros(0, object)] * 2, *[np.zeros((0, 0))] * 2, peers)
        common, found = _correlate(left, right, common_days)
        names, others = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        if rows["a"].iloc[0] == rows["b"].iloc[0]:
            found = np.triu(found, 1) + np.triu(found, 1).T  # the same value both ways
            np.fill_diagonal(found, np.nan)
            return _best(names, others, common, found, peers)
        return pd.concat([_best(names, others, common, found, peers), _best(others, names, common.T, found.T, peers)])

    dealt = histories.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "ticker", "days", "changes", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )
    best = met.groupBy("a", "b").applyInPandas(compare, "ticker string, peer string, common_days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).drop("rank")
