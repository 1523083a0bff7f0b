"""Shared lines against plain counting, on rows made up for the test."""

from collections import Counter

import pytest

from fundloom.llm.shared_lines import drop_shared_lines

SCHEMA = "doc_id long, text string, n_lines string, keep string"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def rows() -> list[tuple]:
    notice = [" All rights RESERVED\r", "all rights reserved", "\tAll Rights reserved "]
    texts = [f"{notice[i % 3]}\nline {i}\n\n{'Menu' if i % 2 else 'É'}\n" for i in range(40)]
    texts[5] = "\n".join(f"own {i}" if i % 50 else "menu" for i in range(1000))  # over several words of the bitmap
    texts += ["all rights reserved", "", None, " \n\t", "é\né", "twice\n" * 30]
    table = [(i, t) for i, t in enumerate(texts)]
    return [*table, (None, "menu\nof no id"), (None, None), (7, "another text of 7\nmenu"), table[3]]


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_of_many_documents_go(spark, keep_first):
    table = rows()
    wanted, count, seen = [], Counter(), set()
    for _, text in set(table):  # rows that repeat id and text are one document
        count.update({key(line) for line in (text or "").split("\n")})
    first = {}
    for place, (doc_id, text) in enumerate(sorted(set(table), key=lambda r: (r[0] is not None, r[0] or 0))):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), (doc_id, text))
    for row in table:
        lines, kept, seen = (row[1] or "").split("\n"), [], set()
        for line in lines:
            again = key(line) in seen or first[key(line)] != row
            if not key(line) or count[key(line)] < 10 or (keep_first and not again):
                kept.append(line)
            seen.add(key(line))
        wanted.append((row[0], "\n".join(kept), "x", len(lines), len(lines) - len(kept)))
    documents = spark.createDataFrame([(i, t, "old", "x") for i, t in table], SCHEMA)
    found = drop_shared_lines(documents, keep_first=keep_first)
    assert found.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
    if keep_first:  # which of the rows without an id comes first is open, but both lack the id
        assert sum(r.n_dropped for r in found.collect()) == sum(w[-1] for w in wanted)
    assert Counter(map(tuple, found.where("doc_id is not null").collect())) == Counter(w for w in wanted if w[0] is not None)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
