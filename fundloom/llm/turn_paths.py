"""The cheapest edits that make a conversation's turns alternate, by the auction algorithm for shortest paths.

A node is a number of turns dealt with and what the last kept turn was.  Arcs are edits, with small integer costs.  The
algorithm (Bertsekas 1991) holds a price for each node, never above its distance to the end, and a path.  It extends the
path along an arc that the prices allow, or raises the price of the path's last node and contracts the path.  Nodes near
the end are settled first, so each path is short and the work grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# What the last kept turn was, and so which turn comes next.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
COMPLETE = frozenset({START, ASSISTANT})


def turn_code(role: str, *, unusable: bool, truncated: bool) -> str:
    """One character for a turn: x if it must go, else its role's initial (o for others), a capital if truncated."""
    code = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return "x" if unusable else code.upper() if truncated else code


def next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def edits(codes: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Arcs from a node, in the order of their letters: letter, cost, and the node that they lead to."""
    role = next_role(state)
    if at < len(codes):
        yield DELETE, COSTS[DELETE], at + 1, state
    yield INSERT, COSTS[INSERT], at, role
    if at < len(codes) and codes[at] != "x":
        initial, extra = codes[at].lower(), TRUNCATED_COST if codes[at].isupper() else 0
        if initial == "s" and state == START:
            yield KEEP, COSTS[KEEP] + extra, at + 1, SYSTEM
        if initial == "ua"[role - USER]:
            yield KEEP, COSTS[KEEP] + extra, at + 1, role
        yield REROLE, COSTS[REROLE] + extra, at + 1, role


def node_prices(codes: str, ends: frozenset[int]) -> list[list[float]]:
    """The distance of every node to the nearest of ``ends`` after the last turn; infinite if there is no way."""
    n = len(codes)
    prices: list[list[float]] = [[0.0] * 4 for _ in range(n + 1)]
    settled = {(n, end) for end in ends}
    for at in range(n, -1, -1):
        if at < n:  # no node is nearer to the end than the nearest one after the next turn
            prices[at] = [min(prices[at + 1])] * 4
        farthest = 3 * (n - at) + 4
        for state in STATES:
            path = [(at, state)]
            while path[-1] not in settled:
                i, s = path[-1]
                arcs = [(cost + prices[j][t], (j, t)) for _, cost, j, t in edits(codes, i, s)]
                least, node = min(arcs)
                if least > farthest:
                    least = inf
                    settled.add((i, s))
                if prices[i][s] < least:
                    prices[i][s] = least
                    path = path[:-1] or path
                else:
                    path.append(node)
            settled.update(path)
    return prices


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, state: int = START, ends: frozenset[int] = COMPLETE) -> str | None:
    """The letters of the cheapest edits of some turns, the least in ASCII order if several cost the same.

    ``state`` is what came before the turns, and ``ends`` what may be last.  None if no edits lead there.
    """
    prices = node_prices(codes, ends)
    if prices[0][state] == inf:
        return None
    at, letters = 0, []
    while at < len(codes) or state not in ends:
        price = prices[at][state]
        letter, _, at, state = next(arc for arc in edits(codes, at, state) if arc[1] + prices[arc[2]][arc[3]] == price)
        letters.append(letter)
    return "".join(letters)
