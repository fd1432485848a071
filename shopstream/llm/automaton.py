"""Minimal acyclic automata that map phrases to counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np


class Counts:
    """Phrases (bytes) with whole-number weights, held in a minimal acyclic automaton.

    Each arc carries how many phrases come before those that it leads to, so the weights on a
    phrase's path sum up to its place in sorted order, and ``weights`` has its count there.
    Phrases with the same endings share states whatever their counts are.
    """

    def __init__(self, first: np.ndarray, labels: bytes, targets: np.ndarray, before: np.ndarray, final: bytes, weights: np.ndarray):
        self.first, self.labels, self.targets, self.before, self.final, self.weights = (
            first.tolist(), labels, targets.tolist(), before.tolist(), final, weights.tolist())

    @classmethod
    def built(cls, phrases: Iterable[tuple[bytes, int]]) -> Counts:
        """The automaton of sorted, distinct phrases: each new one closes the states that no later one can reach."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []                            # phrases reachable from each closed state
        weights: list[int] = []
        path: list[list] = [[False]]                     # open states: final or not, then label, target, label, target ...
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                number = known.get(state)
                if number is None:
                    number = known[state] = len(sizes)
                    sizes.append(state[0] + sum([sizes[t] for t in state[2::2]]))
                if path:
                    path[-1].append(number)

        for phrase, weight in phrases:
            weights.append(weight)
            common, most = 0, min(len(last), len(phrase))
            while common < most and last[common] == phrase[common]:
                common += 1
            close(common + 1)
            for label in phrase[common:]:
                path[-1].append(label)
                path.append([False])
            path[-1][0] = True
            last = phrase
        close(0)
        first, labels, targets, before = [0], bytearray(), [], []
        for state in known:                              # in order of their numbers; the root comes last
            place = int(state[0])
            for target in state[2::2]:
                before.append(place)
                place += sizes[target]
            labels += bytes(state[1::2])
            targets += state[2::2]
            first.append(len(targets))
        return cls(np.array(first, np.int32), bytes(labels), np.array(targets, np.int32), np.array(before, np.int32),
                   bytes(s[0] for s in known), np.array(weights, np.int64))

    def get(self, phrase: bytes) -> int:
        """The phrase's weight, 0 if it isn't held."""
        state, place = len(self.first) - 2, 0
        for label in phrase:
            arc = self.labels.find(label, self.first[state], self.first[state + 1])
            if arc < 0:
                return 0
            place += self.before[arc]
            state = self.targets[arc]
        return self.weights[place] if self.final[state] else 0

    def items(self) -> Iterator[tuple[bytes, int]]:
        """All phrases in sorted order with their weights."""
        weights = iter(self.weights)
        todo = [(len(self.first) - 2, b"")]
        while todo:
            state, phrase = todo.pop()
            if self.final[state]:
                yield phrase, next(weights)
            for arc in range(self.first[state + 1] - 1, self.first[state] - 1, -1):
                todo.append((self.targets[arc], phrase + self.labels[arc: arc + 1]))

    def parts(self) -> tuple[bytes, ...]:
        """The automaton as binary values, for ``of_parts``."""
        return (np.array(self.first, np.int32).tobytes(), self.labels, np.array(self.targets, np.int32).tobytes(),
                np.array(self.before, np.int32).tobytes(), self.final, np.array(self.weights, np.int64).tobytes())

    @classmethod
    def of_parts(cls, parts) -> Counts:
        first, labels, targets, before, final, weights = parts
        return cls(np.frombuffer(first, np.int32), bytes(labels), np.frombuffer(targets, np.int32),
                   np.frombuffer(before, np.int32), bytes(final), np.frombuffer(weights, np.int64))


def by_range(phrases: list[tuple[bytes, int]], borders: list[bytes]) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    """Sorted phrases cut before each of ``borders``: the number of each range that has any, and its phrases."""
    keys = [p for p, _ in phrases]
    at = 0
    while at < len(phrases):
        number = bisect_right(borders, keys[at])
        end = len(phrases) if number == len(borders) else bisect_left(keys, borders[number], at)
        yield number, phrases[at:end]
        at = end
