"""Removal of byte strings that an earlier document has too, exact to the byte.

Equal strings of 50 bytes have the same smallest 24-byte piece by hash.  Such pieces, one in fourteen, are the anchors by
which documents find each other: every document asks, for all its anchors, whether other documents have them and with
the same surroundings.  Where an earlier document has both, everything around the anchor is repeated.  Where it has the
anchor alone, a match begins or ends nearby.  Only these edges are compared byte by byte: their suffixes are sorted in
shards, and the shards' Burrows-Wheeler transforms are merged.

Questions and answers travel as packed arrays, one for each block of documents and bucket of hashes.  A piece that very
many documents share thus costs a few bytes for each, and no document meets all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.suffix_merge import repeated_windows
from fundloom.llm.text_blocks import BASE, BLOCK_IDS, CODES, Block, arrow_table, bucket_count, by_bucket, in_blocks, mix, powers

LENGTH = 50
PIECE = 24
REACH = LENGTH - PIECE
SIDE = REACH // 2  # a string of 50 bytes takes in this much to the left or to the right of its anchor, or more
ANCHORED, REPEATED = 1, 2
PARTS = 32  # parts of edges per bucket, so that a part's suffixes fit in a processor's cache


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


class AnchoredBlock(Block):
    """A block with its anchors."""

    def __init__(self, table: pa.Table):
        super().__init__(table)
        self.find_anchors()

    def find_anchors(self) -> None:
        """Find the anchors, with hashes of the anchor itself and of all strings of 50 bytes around it."""
        n = len(self.data)
        self.at = np.zeros(0, np.int64)
        if n >= LENGTH:
            power, inverse = powers(1 << int(n).bit_length())
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(CODES[self.data] * power[:n], out=sums[1:])
            codes = mix((sums[PIECE:] - sums[:-PIECE]) * inverse[: n - PIECE + 1]) | np.uint64(1)
            least = _slide(np.minimum, codes, REACH + 1)
            for end in self.bounds[1:-1]:  # no string crosses from one document to the next
                least[max(0, end - LENGTH + 1) : end] = 0
            around = np.zeros(len(least) + 2 * REACH, np.uint64)
            around[REACH : REACH + len(least)] = least
            self.at = np.flatnonzero(_slide(np.maximum, around, REACH + 1) == codes)
        self.row = np.searchsorted(self.bounds, self.at, side="right") - 1
        self.low = np.maximum(self.at - REACH, self.bounds[self.row])
        self.high = np.minimum(self.at + LENGTH, self.bounds[self.row + 1])
        if len(self.at):
            self.code = codes[self.at]
            place = ((self.at - self.low) * 64 + self.high - self.at).astype(np.uint64)
            self.around = mix((sums[self.high] - sums[self.low]) * inverse[self.low] + place * np.uint64(BASE))
            left = np.maximum(self.at - SIDE, self.low)
            right = np.minimum(self.at + PIECE + SIDE, self.high)
            self.left = mix((sums[self.at] - sums[left]) * inverse[left]).astype(np.uint16)
            self.right = mix((sums[right] - sums[self.at]) * inverse[self.at]).astype(np.uint16)
        else:
            self.code = self.around = self.left = self.right = np.zeros(0, np.uint64)


QUESTIONS = "block long, bucket long, codes binary, around binary, sides binary, place binary"
ANSWERS = "block long, bucket long, state binary"
EDGES = "part long, block long, row int, start int, stop int, owner long, bytes binary"
REPEATS = "block long, row int, start int, stop int"


def _answer(questions: pa.Table) -> pa.Table:
    """For one bucket, tell each block which anchors earlier documents share.

    An anchor that occurs in several surroundings can lie in a repeated string only if what is next to it on one side
    occurs twice too.  Sides are compared by 16 bits, which lets a few needless edges through and loses none.
    """
    questions = questions.sort_by("block")
    read = lambda name, kind: np.frombuffer(b"".join(questions[name].to_pylist()), kind)
    codes, place = read("codes", np.uint32), read("place", np.uint8)
    around = np.zeros((len(codes), 4), np.uint16)
    around[:, :3] = read("around", np.uint16).reshape(-1, 3)
    around = around.view(np.uint64).ravel()
    sizes = np.array([len(p) for p in questions["place"].to_pylist()])
    owner = np.repeat(questions["block"].to_numpy(), sizes) * BLOCK_IDS + place
    order = np.lexsort((around, codes))  # stable, and owners ascend already
    codes, around, owner = codes[order], around[order], owner[order]
    new_code = np.diff(codes, prepend=~codes[:1]) != 0
    new_kind = new_code | (np.diff(around, prepend=around[:1]) != 0)
    first = np.flatnonzero(new_kind)
    earlier = owner > owner[first][np.cumsum(new_kind) - 1]
    group, groups = np.cumsum(new_code) - 1, np.flatnonzero(new_code)
    kinds = np.add.reduceat(new_kind, groups, dtype=np.int64)
    several = (kinds > 1) & (np.minimum.reduceat(owner, groups) < np.maximum.reduceat(owner, groups))
    open_ones = np.flatnonzero(several[group] & ~earlier)
    edge = np.zeros(len(open_ones), bool)
    for side in read("sides", np.uint16).reshape(-1, 2)[order[open_ones]].T:
        joint = group[open_ones] << 16 | side
        _, which, times = np.unique(joint, return_inverse=True, return_counts=True)
        edge |= times[which] > 1
    found = np.where(earlier, REPEATED, 0).astype(np.uint8)
    found[open_ones[edge]] = ANCHORED
    state = np.empty(len(codes), np.uint8)
    state[order] = found
    ends = np.cumsum(sizes)
    parts = [state[e - s : e].tobytes() for s, e in zip(sizes, ends, strict=True)]
    return pa.table({"block": questions["block"], "bucket": questions["bucket"], "state": pa.array(parts, pa.binary())})


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def _cover(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _merge(edges: pa.Table) -> pa.Table:
    """Compare the edges of one part; ranges that are known to be repeated pass through."""
    known = edges.filter(pc.is_null(edges["bytes"])).select(["block", "row", "start", "stop"])
    edges = edges.filter(pc.is_valid(edges["bytes"]))
    if len(edges) < 2:
        return known
    strings, at = repeated_windows(edges["bytes"].to_pylist(), edges["owner"].to_numpy(), LENGTH)
    new = np.r_[True, (np.diff(strings) != 0) | (np.diff(at) != 1)] if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(at)] - 1 if len(first) else first
    found = edges.select(["block", "row", "start"]).take(strings[first])
    start = found["start"].to_numpy() + at[first]
    stop = start + (at[last] - at[first]) + 1
    found = pa.table({"block": found["block"], "row": found["row"], "start": start.astype(np.int32), "stop": stop.astype(np.int32)})
    return pa.concat_tables([known, found])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Keeps the columns of ``documents`` and adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs removed); columns with these names are replaced.  Texts are taken as UTF-8, null ones as empty.
    Strings are judged on the input, so what one document loses still counts against later ones.  Rows with the same
    doc_id do not count against each other, and rows without one come last.
    """
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    texts = in_blocks(documents.drop(*added))
    buckets = bucket_count(documents)
    parts = buckets * PARTS

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = AnchoredBlock(table)
        place = (block.owner % BLOCK_IDS).astype(np.uint8)[block.row]
        around = block.around.view(np.uint16).reshape(-1, 4)[:, :3]
        code, sides = block.code.astype(np.uint32), np.stack([block.left, block.right], axis=1)
        rows = [
            (key[0].as_py(), bucket, code[i].tobytes(), around[i].tobytes(), sides[i].tobytes(), place[i].tobytes())
            for bucket, i in by_bucket(block.code, buckets)
        ]
        return arrow_table(QUESTIONS, rows)

    def find_edges(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Ranges of starts of repeated strings, and the bytes around anchors that only other surroundings share."""
        block, number = AnchoredBlock(table), key[0].as_py()
        told = dict(zip(answers["bucket"].to_pylist(), answers["state"].to_pylist(), strict=True))
        state = np.zeros(len(block.at), np.uint8)
        for bucket, i in by_bucket(block.code, buckets):
            state[i] = np.frombuffer(told[bucket], np.uint8)
        same = state == REPEATED
        known = _cover(len(block.data), block.low[same], block.high[same] - LENGTH + 1)
        rows = []
        for start, stop in zip(*_runs(known), strict=True):
            row = int(np.searchsorted(block.bounds, start, side="right")) - 1
            while start < stop:  # adjoining documents can make one run
                end = min(stop, block.bounds[row + 1])
                origin = block.bounds[row]
                rows.append((int(start) % parts, number, row, int(start - origin), int(end - origin), None, None))
                start, row = end, row + 1
        unknown = np.r_[0, np.cumsum(~known)]
        for i in np.flatnonzero(state == ANCHORED):
            low, high = block.low[i], block.high[i] - LENGTH + 1
            if unknown[high] > unknown[low]:
                free = np.flatnonzero(~known[low:high])
                low, high = low + free[0], low + free[-1] + LENGTH
                row = block.row[i]
                part = int(block.code[i] >> np.uint64(20)) % parts
                start = int(low - block.bounds[row])
                rows.append((part, number, int(row), start, 0, int(block.owner[row]), block.data[low:high].tobytes()))
        return arrow_table(EDGES, rows)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        block = Block(table)
        origin = block.bounds[repeats["row"].to_numpy()] if len(repeats) else np.zeros(0, np.int64)
        starts = origin + repeats["start"].to_numpy()
        gone = _cover(len(block.data), starts, origin + repeats["stop"].to_numpy() + LENGTH - 1)
        kept, removed, spans = [], [], []
        for low, high in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            part = gone[low:high]
            kept.append(block.data[low:high][~part].tobytes())
            removed.append(int(part.sum()))
            spans.append(len(_runs(part)[0]))
        out = block.table.drop_columns(["_block"])
        out = out.append_column("kept", pa.array(kept, pa.binary()))
        for name, values in (("n_bytes", np.diff(block.bounds)), ("n_removed", removed), ("n_spans", spans)):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    blocks = texts.groupBy("_block")
    answers = blocks.applyInArrow(ask, QUESTIONS).groupBy("bucket").applyInArrow(_answer, ANSWERS)
    edges = blocks.cogroup(answers.groupBy("block")).applyInArrow(find_edges, EDGES)
    repeats = edges.groupBy("part").applyInArrow(_merge, REPEATS)
    schema = texts.drop("_block").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(cut, schema)


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated strings cut from ``text`` and ``n_chars`` counted anew.

    A cut can split a character; what is left of it goes.  Documents that lose all their text are dropped, and those that
    had none stay.
    """
    cut = remove_repeats(documents)
    text = F.pandas_udf(lambda parts: parts.map(lambda part: part.decode(errors="ignore")), "string")("kept")
    cut = cut.where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0)).withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(documents.columns)
