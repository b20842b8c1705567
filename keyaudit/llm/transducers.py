"""Small finite-state transducers over one-letter symbols, and their composition."""

from __future__ import annotations

from typing import NamedTuple


class Transducer(NamedTuple):
    """Arcs by (state, symbol): the next state and the symbol put out. Other symbols pass as
    they are; ``default`` says which state follows then (the same one if it isn't listed)."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    default: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.default.get(state, state), symbol)


def compose(first: Transducer, second: Transducer, alphabet: str) -> Transducer:
    """One transducer that does what feeding ``first`` into ``second`` does."""
    numbers, waiting, arcs = {(0, 0): 0}, [(0, 0)], {}
    while waiting:
        pair = waiting.pop()
        for symbol in alphabet:
            one, passed = first.step(pair[0], symbol)
            two, out = second.step(pair[1], passed)
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                waiting.append((one, two))
            arcs[numbers[pair], symbol] = (numbers[one, two], out)
    return Transducer(arcs, {})
