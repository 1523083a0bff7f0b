"""Language identification by compression: the language whose text helps most to compress a document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.tables import fixed_sample

UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text in lower case with each run of other characters as one space."""
    return NO_LETTERS.sub(" ", text.lower()).encode()


def language_samples(examples: DataFrame, *, documents: int = 400, sample_bytes: int = 400_000) -> dict[str, bytes]:
    """For each language in ``examples`` (text, lang), the text of a fixed pseudo-random choice of documents.

    At most ``documents`` documents and ``sample_bytes`` bytes for a language, so the result is small at any size.
    """
    written = examples.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0)).select("lang", "text")
    chosen = (
        fixed_sample(written, ["text"], documents, by="lang")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("text"), "text"))).alias("texts"))
        .select("lang", F.substring(F.array_join("texts.text", "\n"), 1, sample_bytes).alias("sample"))
    )
    return {row.lang: letters(row.sample)[:sample_bytes] for row in chosen.collect()}


def identify_language(
    text: Column, samples: dict[str, bytes], *, piece_bytes: int = 1024, level: int = 3, min_margin: float = 0.005
) -> Column:
    """Predict the language of whole texts, as a struct of

    ``lang_pred``: the language whose sample, as raw-content dictionary, gives the smallest output; equal sizes go to
    the first name.  ``und`` for a text that is null or has no letter, or if there are no samples.
    ``score``: how much smaller it is than the next best, 0 to 1; with one language only, 1.
    ``accepted``: false where that margin is below ``min_margin``.

    Texts are compressed in pieces, so that the dictionary counts as much at the end of a long text as at its start.
    """
    names = sorted(samples)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = []
        for name in names:
            content = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            packers.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))

        def one(text: str | None) -> tuple[str, float, bool]:
            if not packers or text is None or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            data = letters(text)
            pieces = [data[i : i + piece_bytes] for i in range(0, len(data), piece_bytes)]
            sizes = [sum(len(p.compress(piece)) for piece in pieces) for p in packers]
            best = min(range(len(names)), key=sizes.__getitem__)
            rest = min((s for i, s in enumerate(sizes) if i != best), default=None)
            margin = 1.0 if rest is None else (rest - sizes[best]) / rest
            return names[best], margin, margin >= min_margin

        for batch in batches:
            yield pd.DataFrame([one(text) for text in batch], columns=["lang_pred", "score", "accepted"])

    return predict(text)
