"""A grammar for scoring abusive clauses, composed of five weighted finite-state transducers.

Each transducer consumes a word class, emits a class for the next transducer, and assigns the
transition a weight. Weights are multiplied across transducers. A clause's score is the weighted sum
of its insults and threats, multiplied by the weight of its terminator.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

WORD_CLASSES = range(12)
(
    OTHER,
    INSULT,
    BOOSTER,
    INTENT,
    VIOLENCE,
    THREAT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    STOP,
    BREAK,
) = WORD_CLASSES

# Punctuation recognised by the grammar.
PUNCTUATION_BY_CLASS = {QUOTE: '"', STOP: ".!?;", BREAK: "\n"}

# English lexicon for each class. Insults in any language can also be learned from labelled data.
WORDS_BY_CLASS = {
    INSULT: (
        "asshole bastard bitch clown coward cretin disgusting dumb dumbass fool idiot idiotic "
        "idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash "
        "vermin worthless"
    ),
    BOOSTER: "absolute bloody complete damn filthy fucking such total utter",
    INTENT: "going gonna i'd i'll shall should wanna want we'll will",
    VIOLENCE: "behead choke hang hurt kill murder punch shoot stab strangle torture",
    TARGET: "u ya you you're youre yourself yourselves",
    NEGATION: "ain't aren't don't isn't neither never nobody nor not wasn't weren't won't wouldn't",
    REPORT: "alleged called claimed quoted reported said says shouted told tweeted wrote yelled",
}

# Scope lengths, in words, for intent and negation, and the weight multiplier for each context.
INTENT_WORDS, NEGATED_WORDS = 4, 4
BOOSTED = 1.5
INTENDED = 2.0
TARGETED = 2.0
NEGATED = 0.05
REPORTED = 0.1

_ENDS, _ABUSE = (STOP, BREAK), (INSULT, THREAT)


class Transducer(NamedTuple):
    """A transducer whose ``step`` maps (state, class) to (next state, output class, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple, word: int) -> tuple[tuple, int, float]:
        first_state, first_output, first_weight = first.step(state[0], word)
        second_state, second_output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _insult_step(boosted: bool, word: int) -> tuple[bool, int, float]:
    """Upweight an insult that directly follows a booster or another insult."""
    return (
        word in (BOOSTER, INSULT),
        word,
        BOOSTED if boosted and word == INSULT else 1.0,
    )


def _threat_step(
    state: tuple[int, float], word: int
) -> tuple[tuple[int, float], int, float]:
    """Emit a threat when a violent verb targets the reader, upweighted after a stated intent."""
    intent_scope, pending_weight = state
    if pending_weight and word == TARGET:
        return (0, 0.0), THREAT, pending_weight
    if word == VIOLENCE:
        return (0, INTENDED if intent_scope else 1.0), OTHER, 1.0
    return (_remaining_scope(intent_scope, word, INTENT, INTENT_WORDS), 0.0), word, 1.0


def _target_step(addressed: bool, word: int) -> tuple[bool, int, float]:
    """Upweight a clause that addresses someone, either before or after the abuse."""
    if word in _ENDS:
        return False, word, TARGETED if addressed else 1.0
    return addressed or word in (TARGET, THREAT), word, 1.0


def _negation_step(left: int, word: int) -> tuple[int, int, float]:
    """Downweight abuse within the scope of a negation."""
    weight = NEGATED if left and word in _ABUSE else 1.0
    return _remaining_scope(left, word, NEGATION, NEGATED_WORDS), word, weight


def _reported_speech_step(
    state: tuple[bool, bool], word: int
) -> tuple[tuple[bool, bool], int, float]:
    """Downweight abuse after a reporting verb in the same clause, or inside quotes on its line."""
    reported, quoted = state
    weight = REPORTED if (reported or quoted) and word in _ABUSE else 1.0
    reported = word == REPORT or (reported and word not in _ENDS)
    return (reported, word != BREAK and quoted != (word == QUOTE)), word, weight


def _remaining_scope(left: int, word: int, trigger: int, scope_length: int) -> int:
    """Return the number of words left in a trigger's scope, which ends at a clause boundary."""
    return scope_length if word == trigger else 0 if word in _ENDS else max(left - 1, 0)


GRAMMAR = (
    Transducer(False, _insult_step),
    Transducer((0, 0.0), _threat_step),
    Transducer(False, _target_step),
    Transducer(0, _negation_step),
    Transducer((False, False), _reported_speech_step),
)


class CompiledTransducer:
    """Transition tables for the reachable states of composed transducers. The start state is 0."""

    def __init__(self, transducers: tuple[Transducer, ...] = GRAMMAR) -> None:
        start, step = reduce(compose, transducers)
        states, arcs = [start], []
        for state in states:
            arcs.append([step(state, word) for word in WORD_CLASSES])
            states += dict.fromkeys(arc[0] for arc in arcs[-1] if arc[0] not in states)
        self.moves = [[states.index(arc[0]) for arc in row] for row in arcs]
        self.written = np.array([[arc[1] for arc in row] for row in arcs])
        self.weights = np.array([[arc[2] for arc in row] for row in arcs])

    def score_clauses(
        self, words: np.ndarray, strengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the end index and score of each clause. The last word must be a ``BREAK``."""
        transitions = self.moves
        path = accumulate(
            words.tolist(), lambda state, word: transitions[state][word], initial=0
        )
        states = np.fromiter(path, int, len(words))
        weights = self.weights[states, words]
        word_scores = np.isin(self.written[states, words], _ABUSE) * weights * strengths
        ends = np.flatnonzero(np.isin(words, _ENDS))
        return (
            ends,
            np.add.reduceat(word_scores, np.append(0, ends + 1)[:-1]) * weights[ends],
        )
