"""The rate at which fingerprints agree, against the exact similarity of word counts.  The texts are made up."""

import random
from collections import Counter
from statistics import mean

from fundloom.llm import fingerprints


def test_agreement_equals_weighted_overlap(spark):
    pick = random.Random(6)
    rows = []
    for i in range(400):  # short and long texts in which few words are frequent, each followed by an edit of it
        # Words of its own for each pair, as the draws of a word are the same in all texts.
        words = pick.choices([f"{i}w{n}" for n in range(400)], [1 / (n + 1) for n in range(400)], k=pick.choice([5, 30, 200, 1000]))
        other = [w if pick.random() < 0.8 else f"x{pick.randint(0, 50)}" for w in words]
        rows += [(2 * i + 1, " ".join(words)), (2 * i, " ".join(other))]
    rows += [(1001, "a a a a b"), (1000, "a a a a c")]
    texts = dict(rows)
    found = fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 2 = 1").collect()
    gaps = {5: [], 30: [], 200: [], 1000: []}
    for row in found:
        a, b = (Counter(texts[i].split()) for i in (row.doc_id, row.doc_id - 1))
        gap = row.near_next - (a & b).total() / (a | b).total()
        if row.doc_id == 1001:
            assert abs(gap) < 0.35  # one bin in six at most
        else:
            gaps[a.total()].append(gap)
    for some in gaps.values():
        assert abs(mean(some)) < 0.02 and max(map(abs, some)) < 0.3


def test_single_documents_and_repeated_ids(spark):
    alone = fingerprints.compare_edits(spark.createDataFrame([(1, "one two three")], "doc_id long, text string")).first()
    assert alone.near_next == 1.0
    rows = fingerprints.compare_edits(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d")], "doc_id long, text string")).collect()
    assert len(rows) == 3 and len({r.fingerprint for r in rows}) == 2
