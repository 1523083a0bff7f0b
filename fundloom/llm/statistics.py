"""Counts that describe the shape of a text, for rules and weak labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punctuation", "n_distinct_words",
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text, the first included."""
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(windows, np.uint64)
    for i in range(width):
        rolled = rolled * _MIX + codes[i : i + windows]
    ordered = np.sort(rolled)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.isin(rolled, repeated)
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + windows] |= starts
    return int(covered.sum())


def describe(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all are 0 for a null text."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes = np.frombuffer(data, np.uint8)
    upper = np.count_nonzero((codes >= 65) & (codes <= 90))
    marks = sum(map(text.count, ".,;:!?"))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITESPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        int(upper),
        marks,
        len(set(words)),
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` by the counts of each whole text.  No other column may have the name of a count."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in text], columns=COUNTS, dtype="int64")

    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, count("text").alias("_counts")).select(*others, "_counts.*")
