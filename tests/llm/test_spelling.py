"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

from fundloom.llm import spelling
from pyspark.sql import functions as F


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(around[word]), counts.get(forms.get(word))))
    return rows


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 100)
    pick = random.Random(4)
    words = ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(6000)]
    words += ["colourful"] * 300 + ["colorful"] * 30 + ["colorfull"] * 3 + ["colourfil"] * 2 + ["é" * 3000] * 2 + ["é" * 3001] * 20
    words += ["tieword1", "tieword2"] * 20 + ["tieword"] * 2  # equally frequent forms
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    found = set(map(tuple, spelling.group_variants(table).collect()))
    assert found == variants(words)
    assert {r[0]: r[2] for r in found}["colorfull"] == "colourful"
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    table = spark.createDataFrame([("Éa ÄB-x1yz×",), (None,), ("",)], "text string")
    runs = [r[0] for r in table.select(spelling.letter_runs(F.col("text"))).collect()]
    assert runs == [["Éa", "Äb", "x", "yz×"], None, []]
