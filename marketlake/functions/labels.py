"""Sentiment label classes and the price/sentiment alignment rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output labels of the alignment rule.
ALIGNED_POSITIVE = "Aligned: Positive"
ALIGNED_NEGATIVE = "Aligned: Negative"
CONTRADICTORY = "Contradictory"
NEUTRAL_MIXED = "Neutral/Mixed"

# Mean sentiment beyond +/- this threshold counts as a directional signal.
SENTIMENT_THRESHOLD = 0.15


def is_positive_label(label: Column) -> Column:
    """Label contains 'bullish' or equals 'positive', ignoring case."""
    return label.ilike("%bullish%") | label.ilike("positive")


def is_negative_label(label: Column) -> Column:
    """Label contains 'bearish' or equals 'negative', ignoring case."""
    return label.ilike("%bearish%") | label.ilike("negative")


def is_neutral_label(label: Column) -> Column:
    """Label equals 'neutral', ignoring case."""
    return label.ilike("neutral")


def alignment(score: Column, ret: Column, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """Did mean sentiment ``score`` and return ``ret`` move the same way?

    Every comparison is strict; a NULL score or a zero/NULL return is neutral.
    """
    pos = score > F.lit(threshold)
    neg = score < F.lit(-threshold)
    up = ret > 0
    down = ret < 0
    return (
        F.when(pos & up, F.lit(ALIGNED_POSITIVE))
        .when(neg & down, F.lit(ALIGNED_NEGATIVE))
        .when((pos & down) | (neg & up), F.lit(CONTRADICTORY))
        .otherwise(F.lit(NEUTRAL_MIXED))
    )
