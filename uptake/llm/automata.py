"""Probabilistic automata learned from example strings by state merging."""

from __future__ import annotations

import math
from collections.abc import Iterable

SYMBOLS = 96
UNSEEN = 0.05


class Automaton:
    """States with counts: strings that end there, and moves by character."""

    def __init__(self):
        self.ends: list[int] = [0]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]  # character -> (state, count)

    def add(self, text: str) -> None:
        state = 0
        for c in text:
            to, n = self.moves[state].get(c, (len(self.ends), 0))
            if not n:
                self.ends.append(0)
                self.moves.append({})
            self.moves[state][c] = to, n + 1
            state = to
        self.ends[state] += 1

    def count(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.moves[state].values())

    def log_likelihood(self, text: str) -> float:
        """Natural log of the string's probability, its end included, per character."""
        state, total = 0, 0.0
        for c in text:
            to, n = self.moves[state].get(c, (0, 0))
            total += math.log((n + UNSEEN) / (self.count(state) + UNSEEN * SYMBOLS))
            state = to
        total += math.log((self.ends[state] + UNSEEN) / (self.count(state) + UNSEEN * SYMBOLS))
        return total / (len(text) + 1)


def _alike(a: Automaton, first: int, second: int, alpha: float) -> bool:
    """Whether what follows the two states may come from one distribution (Hoeffding bound)."""
    width, pairs = math.sqrt(math.log(2 / alpha) / 2), [(first, second)]
    while pairs:
        p, q = pairs.pop()
        n, m = a.count(p), a.count(q)
        bound = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        if abs(a.ends[p] / n - a.ends[q] / m) > bound:
            return False
        for c in {*a.moves[p], *a.moves[q]}:
            (to_p, i), (to_q, j) = a.moves[p].get(c, (0, 0)), a.moves[q].get(c, (0, 0))
            if abs(i / n - j / m) > bound:
                return False
            if i and j:
                pairs.append((to_p, to_q))
    return True


def _fold(a: Automaton, into: int, tree: int) -> None:
    """Add the counts of a subtree to a state and what follows it."""
    pairs = [(into, tree)]
    while pairs:
        p, q = pairs.pop()
        a.ends[p] += a.ends[q]
        for c, (to_q, j) in a.moves[q].items():
            to_p, i = a.moves[p].get(c, (to_q, 0))
            a.moves[p][c] = to_p, i + j
            if i:
                pairs.append((to_p, to_q))


def learn(examples: Iterable[str], alpha: float = 0.05) -> Automaton:
    """Build the prefix tree of `examples` and merge each state, in breadth-first
    order, into the first kept state that is statistically compatible."""
    a = Automaton()
    for text in sorted(examples):
        a.add(text)
    kept, border = [0], [(0, c) for c in sorted(a.moves[0])]
    while border:
        origin, c = border.pop(0)
        state, n = a.moves[origin][c]
        if state in kept:
            continue
        same = next((k for k in kept if _alike(a, k, state, alpha)), None)
        if same is None:
            kept.append(state)
            border += [(state, x) for x in sorted(a.moves[state])]
        else:
            known = {k: set(a.moves[k]) for k in kept}
            a.moves[origin][c] = same, n
            _fold(a, same, state)
            border += [(k, x) for k in kept for x in sorted({*a.moves[k]} - known[k])]
    return a
