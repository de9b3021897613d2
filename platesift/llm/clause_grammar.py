"""A weighted finite-state grammar for detecting abusive clauses.

A clause is encoded as one symbol per word. Five transducers are composed into one. The first two
match an insult or a threat and rewrite it to ``HIT``; the others weight that hit by whether it has
a target, is negated or occurs in reported speech. Weights multiply along a path, and a clause's
score is the weight of its best path.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT VIOLENCE INTENT TARGET NEGATION REPORT QUOTE CONTRAST STOP HIT",
    start=0,
)

INSULT_WEIGHT = 0.8
THREAT_WEIGHT = 1.0
UNTARGETED_FACTOR = 0.5
NEGATED_FACTOR = 0.05
REPORTED_FACTOR = 0.1

# Maximum distance, in words, at which a preceding trigger still applies to a hit.
INTENT_WINDOW = 4
TARGET_WINDOW = 6
NEGATION_WINDOW = 4

# Output symbol, next state and weight.
Arc = tuple[Symbol, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """Emits one output symbol per input symbol. ``final`` returns 0 for non-accepting states."""

    start: Hashable
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``. Arcs are built lazily."""

        @cache
        def arcs(state: tuple, symbol: Symbol) -> list[Arc]:
            return [
                (output, (self_state, other_state), self_weight * other_weight)
                for intermediate, self_state, self_weight in self.arcs(state[0], symbol)
                for output, other_state, other_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        def final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)

    def best_weight(self, symbols: Iterable[int]) -> float:
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            previous_weights, state_weights = state_weights, {}
            for state, weight in previous_weights.items():
                for _, next_state, arc_weight in self.arcs(state, symbol):
                    state_weights[next_state] = max(
                        state_weights.get(next_state, 0.0), weight * arc_weight
                    )
        return max(
            (weight * self.final(state) for state, weight in state_weights.items()),
            default=0.0,
        )


def _remaining_scope(
    remaining: int, symbol: Symbol, trigger: Symbol, window: int
) -> int:
    """Return the number of words left in a trigger's scope. A contrast such as "but" ends it."""
    return (
        window
        if symbol == trigger
        else 0 if symbol == Symbol.CONTRAST else max(remaining - 1, 0)
    )


def _insult(state: None, symbol: Symbol) -> Iterator[Arc]:
    yield symbol, state, 1.0
    if symbol == Symbol.INSULT:
        yield Symbol.HIT, state, INSULT_WEIGHT


def _threat(intent: int, symbol: Symbol) -> Iterator[Arc]:
    """Match a violent word as a threat only in the scope of a word expressing intent or demand."""
    yield symbol, _remaining_scope(intent, symbol, Symbol.INTENT, INTENT_WINDOW), 1.0
    if symbol == Symbol.VIOLENCE and intent:
        yield Symbol.HIT, 0, THREAT_WEIGHT


def _target(state: tuple[str, int], symbol: Symbol) -> Iterator[Arc]:
    """Accept exactly one hit and track whether a target occurs shortly before or after it."""
    phase, remaining = state
    if symbol == Symbol.HIT:
        if phase == "before":
            yield symbol, (
                ("aimed", 0) if remaining else ("unaimed", TARGET_WINDOW // 2)
            ), 1.0
    elif phase == "before":
        yield symbol, (
            phase,
            _remaining_scope(remaining, symbol, Symbol.TARGET, TARGET_WINDOW),
        ), 1.0
    else:
        target_found = remaining and symbol == Symbol.TARGET
        yield symbol, (
            ("aimed", 0) if target_found else (phase, max(remaining - 1, 0))
        ), 1.0


def _negation(denied: int, symbol: Symbol) -> Iterator[Arc]:
    weight = NEGATED_FACTOR if symbol == Symbol.HIT and denied else 1.0
    yield symbol, _remaining_scope(
        denied, symbol, Symbol.NEGATION, NEGATION_WINDOW
    ), weight


def _reported_speech(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
    reported, quoted = state
    weight = REPORTED_FACTOR if symbol == Symbol.HIT and (reported or quoted) else 1.0
    reported = symbol == Symbol.REPORT or (reported and symbol != Symbol.CONTRAST)
    yield symbol, (reported, quoted != (symbol == Symbol.QUOTE)), weight


_TARGET_FACTORS = {"before": 0.0, "unaimed": UNTARGETED_FACTOR, "aimed": 1.0}

GRAMMAR = reduce(
    Transducer.compose,
    [
        Transducer(None, _insult),
        Transducer(0, _threat),
        Transducer(("before", 0), _target, lambda state: _TARGET_FACTORS[state[0]]),
        Transducer(0, _negation),
        Transducer((False, False), _reported_speech),
    ],
)

STOP_MARKS = ".!?;\n。！？"
QUOTE_MARKS = '"“”„«»'

# English words for each symbol. Words are split on apostrophes, hence the tokens "ll" and "t".
ENGLISH_LEXICON = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch bitches clown clowns cretin cretins dimwit
        disgusting dumb dumbass fool fools idiot idiotic idiots imbecile imbeciles jerk jerks loser
        losers moron moronic morons pathetic scum scumbag scumbags stupid trash vermin worthless
    """,
    Symbol.VIOLENCE: "behead die hurt kill lynch murder punch shoot slaughter stab strangle",
    Symbol.INTENT: "deserve deserves go going gonna hope ll must shall should wanna want will",
    Symbol.TARGET: "he her him she them they u you your yours yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never nobody nor not t",
    Symbol.REPORT: "according called claimed claims quoted reported said says shouted told wrote",
    Symbol.CONTRAST: "although but however though yet",
}
