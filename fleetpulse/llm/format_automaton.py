"""Probabilistic automata that learn the format of strings from examples.

The examples form a prefix tree with counts, in which a dot is a separator and all other characters
count as filler. States after which strings go on alike, within a Hoeffding bound, are merged. That
keeps the lengths of fixed formats and turns variable parts into loops. Each state then learns from
the examples which characters appear there. The result gives any string a likelihood; a string that
leaves the learned format has none.
"""

from __future__ import annotations

import math
import statistics
import string
from collections import Counter

# An unseen character is as likely as its class was, if any of the class was seen.
_CLASSES = (string.digits, "abcdef", string.ascii_lowercase[6:], "ABCDEF", string.ascii_uppercase[6:], *"+/_.=-")
# Shares of characters to expect before any text was seen, and how many seen characters outweigh them.
_EXPECTED = {string.ascii_lowercase: 0.8, string.digits: 0.08, string.ascii_uppercase: 0.06, "+/_.=-": 0.06}
_EXPECTED_SHARE = {c: share / len(chars) for chars, share in _EXPECTED.items() for c in chars}
EXPECTED_WEIGHT = 1000
PAIR_WEIGHT = 50  # uses of a character before its pairs count more than single characters
REPEATS = 0.1  # chance that ordinary text repeats a character just so, as in rulers and fillers
_CLASS_WEIGHT = 5  # examples that the class counts for, against the characters themselves


def _symbol(character: str) -> str:
    return "." if character == "." else "x"


def _character_logs(seen: Counter) -> dict[str, float]:
    """Log2 probability of each character of the classes in ``seen``."""
    total, out = sum(seen.values()), {}
    for chars in _CLASSES:
        share = sum(seen[c] for c in chars) / total
        if share:
            for c in chars:
                out[c] = math.log2((seen[c] + _CLASS_WEIGHT * share / len(chars)) / (total + _CLASS_WEIGHT))
    return out


class FormatAutomaton:
    """Learned from ``examples``, which hold letters, digits and ``+/_.=-``.

    Every fifth example is held back to set how likely a string must be to be accepted.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        held_back = examples[4::5] or examples
        if len(examples) > 4:
            examples = [x for i, x in enumerate(examples) if i % 5 != 4]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._next: list[dict[str, int]] = [{}]  # state -> symbol -> state
        self._count: list[dict[str, int]] = [{"": 0}]  # symbol -> uses; "": ends here
        for text in sorted(examples):
            self._add(map(_symbol, text))
        self._merge_states()
        self._end = [math.log2(c[""] / sum(c.values())) if c[""] else -math.inf for c in self._count]
        self._characters = self._learn_characters(examples)
        means = [self.score(x) / (len(x) + 1) for x in held_back]
        means = [x for x in means if x > -math.inf]
        self.lowest = statistics.fmean(means) - 3 * statistics.pstdev(means) if means else math.inf

    def score(self, text: str) -> float:
        """Log2 likelihood, the end included; -inf outside the format."""
        state, total = 0, 0.0
        for c in text:
            log = self._characters[state].get(c)
            if log is None:
                return -math.inf
            total += log
            state = self._next[state][_symbol(c)]
        return total + self._end[state]

    def accepts(self, text: str) -> bool:
        """Whether ``text`` is, by its length, at most three deviations less likely than the examples."""
        return self.score(text) / (len(text) + 1) >= self.lowest

    def _learn_characters(self, examples: list[str]) -> list[dict[str, float]]:
        seen = [Counter() for _ in self._next]
        for text in examples:
            state = 0
            for c in text:
                seen[state][c] += 1
                state = self._next[state][_symbol(c)]
        going_on = [1 - c[""] / max(sum(c.values()), 1) for c in self._count]
        return [
            {c: log + math.log2(on) for c, log in _character_logs(chars).items()} if chars and on else {}
            for chars, on in zip(seen, going_on)
        ]

    def _add(self, symbols) -> None:
        state = 0
        for s in symbols:
            self._count[state][s] = self._count[state].get(s, 0) + 1
            if s not in self._next[state]:
                self._next[state][s] = len(self._next)
                self._next.append({})
                self._count.append({"": 0})
            state = self._next[state][s]
        self._count[state][""] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether the strings that follow both states have like frequencies."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self._count[a], self._count[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            slack = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if slack >= 1:
                continue  # too few strings to tell, here and further on
            if any(abs(x.get(s, 0) / n - y.get(s, 0) / m) > slack for s in x.keys() | y.keys()):
                return False
            shared = self._next[a].keys() & self._next[b].keys()
            pairs += [(self._next[a][s], self._next[b][s]) for s in shared]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree of the prefix tree to a state."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            for s, n in self._count[b].items():
                self._count[a][s] = self._count[a].get(s, 0) + n
            for s, child in self._next[b].items():
                if s in self._next[a]:
                    pairs.append((self._next[a][s], child))
                else:
                    self._next[a][s] = child

    def _merge_states(self) -> None:
        final = [0]
        open_edges = [(0, s) for s in sorted(self._next[0])]
        while open_edges:
            at, s = open_edges.pop(0)
            state = self._next[at][s]
            if state in final:
                continue
            twin = next((r for r in final if self._alike(r, state)), None)
            if twin is None:
                final.append(state)
                open_edges += [(state, x) for x in sorted(self._next[state])]
                continue
            self._next[at][s] = twin
            self._fold(twin, state)
            known = set(open_edges)
            for r in final:  # folding can attach new subtrees
                open_edges += [
                    (r, x) for x, to in sorted(self._next[r].items())
                    if to not in final and (r, x) not in known
                ]
        number = {state: i for i, state in enumerate(final)}
        self._count = [self._count[state] for state in final]
        self._next = [{s: number[to] for s, to in self._next[x].items()} for x in final]


class OrdinaryText:
    """Likelihood of a string as ordinary text, by pairs of characters in ``examples``."""

    def __init__(self, examples: list[str]):
        self._pairs = Counter(pair for x in examples for pair in zip(" " + x, x))
        self._firsts = Counter(c for x in examples for c in " " + x[:-1])
        self._singles = Counter(c for x in examples for c in x)
        self._total = self._singles.total()

    def score(self, text: str) -> float:
        """Log2 likelihood; pairs back off to characters, and those to their expected shares."""
        total = 0.0
        for a, b in zip(" " + text, text):
            single = (self._singles[b] + EXPECTED_WEIGHT * _EXPECTED_SHARE[b]) / (self._total + EXPECTED_WEIGHT)
            pair = (self._pairs[a, b] + PAIR_WEIGHT * single) / (self._firsts[a] + PAIR_WEIGHT)
            total += math.log2((1 - REPEATS) * pair + REPEATS * (a == b))
        return total
