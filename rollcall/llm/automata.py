"""Probabilistic automata learned from example strings.

The examples form a prefix tree with counts. States whose continuations do not
differ statistically are merged, which turns repeated structure into loops and
shared states; relative frequencies then give the probability of a string.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

UNSEEN = math.log(1e-4)

# One symbol per kind of character; all others stand for themselves.
CLASSES = {c: s for chars, s in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")) for c in chars}
SIZES = {"0": 10, "a": 6, "g": 20, "A": 26}


def shape(text: str) -> str:
    return "".join(CLASSES.get(c, c) for c in text)


@dataclass
class State:
    passed: int = 0
    ended: int = 0
    next: dict[str, State] = field(default_factory=dict)
    taken: dict[str, int] = field(default_factory=dict)


def _tree(strings: list[str]) -> State:
    root = State()
    for text in strings:
        state = root
        for symbol in text:
            state.passed += 1
            state.taken[symbol] = state.taken.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.passed += 1
        state.ended += 1
    return root


def _differ(a: int, n: int, b: int, m: int, risk: float) -> bool:
    """Hoeffding's test: a of n and b of m come from different rates."""
    return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / risk)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))


def _compatible(a: State, b: State, risk: float) -> bool:
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if _differ(a.ended, a.passed, b.ended, b.passed, risk):
            return False
        for symbol in a.taken.keys() | b.taken.keys():
            if _differ(a.taken.get(symbol, 0), a.passed, b.taken.get(symbol, 0), b.passed, risk):
                return False
            if symbol in a.next and symbol in b.next:
                todo.append((a.next[symbol], b.next[symbol]))
    return True


def _fold(into: State, tree: State) -> None:
    """Add a subtree's counts to a state and those behind it."""
    todo = [(into, tree)]
    while todo:
        into, tree = todo.pop()
        into.passed += tree.passed
        into.ended += tree.ended
        for symbol, count in tree.taken.items():
            into.taken[symbol] = into.taken.get(symbol, 0) + count
            if symbol in into.next:
                todo.append((into.next[symbol], tree.next[symbol]))
            else:
                into.next[symbol] = tree.next[symbol]


@dataclass
class Automaton:
    """Transitions as plain tables: state -> symbol -> (next state, log probability per character)."""

    moves: list[dict[str, tuple[int, float]]]
    ends: list[float]

    def score(self, text: str) -> float:
        """Mean log probability per character, its end included."""
        state, total = 0, 0.0
        for i, symbol in enumerate(shape(text)):
            step = self.moves[state].get(symbol)
            if step is None:  # left the known format: every further character counts as unseen
                return (total + UNSEEN * (len(text) - i + 1)) / (len(text) + 1)
            state, total = step[0], total + step[1]
        return (total + self.ends[state]) / (len(text) + 1)


def infer(strings: list[str], risk: float = 0.05) -> Automaton:
    """The automaton of a list of example strings; at least one is needed."""
    root = _tree([shape(s) for s in strings])
    kept, border = [root], [(root, s) for s in root.next]
    while border:
        parent, symbol = border.pop(0)
        state = parent.next[symbol]
        if any(state is k for k in kept):
            continue
        for known in kept:
            if _compatible(known, state, risk):
                parent.next[symbol] = known
                _fold(known, state)
                break
        else:
            kept.append(state)
        border = [(k, s) for k in kept for s in k.next if not any(k.next[s] is x for x in kept)]
    place = {id(k): i for i, k in enumerate(kept)}
    return Automaton(
        [{s: (place[id(n)], math.log(k.taken[s] / k.passed / SIZES.get(s, 1))) for s, n in k.next.items()} for k in kept],
        [math.log(k.ended / k.passed) if k.ended else UNSEEN for k in kept],
    )
