"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers are composed into one. Each reads a token's tags, may add tags for downstream
transducers, and emits the names of the weights on the arc it takes:

    reported speech -> negation -> insult -> threat -> target

As a result, "you are an idiot", "you are not an idiot" and "she called him an idiot" take different
paths. A clause's score is the sum of the arc weights along its path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import Flag, auto
from functools import reduce
from typing import NamedTuple


class Tag(Flag):
    """Lexical token categories, followed by the context flags that the transducers add."""

    PLAIN = 0
    INSULT = auto()
    MILD_INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()

    REPORTED = auto()
    NEGATED = auto()
    ABUSIVE = auto()


Arc = tuple[Hashable, Tag, tuple[str, ...]]

NEGATION_WINDOW = 3
VICTIM_WINDOW = 2

# Prior arc weights, as log odds of toxicity, before training on labelled data.
PRIOR_WEIGHTS = {
    "insult": 3.5,
    "mild_insult": 1.5,
    "piled_insult": 0.5,
    "negated_insult": 0.0,
    "reported_insult": 0.5,
    "threat": 2.0,
    "intended_threat": 5.0,
    "negated_threat": 0.0,
    "reported_threat": 1.0,
    "aimed": 3.0,
}


class Transducer(NamedTuple):
    """A deterministic transducer. `step(state, tags)` returns (next state, tags, weight names)."""

    start: Hashable
    step: Callable[[Hashable, Tag], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second` and adds their weights."""

    def step(state: tuple, tags: Tag) -> Arc:
        first_state, first_output, first_weights = first.step(state[0], tags)
        second_state, output, second_weights = second.step(state[1], first_output)
        return (first_state, second_state), output, first_weights + second_weights

    return Transducer((first.start, second.start), step)


def _reported_speech_step(state: str, tags: Tag) -> Arc:
    """Tag quoted tokens, and the rest of a clause after a reporting verb, as reported speech."""
    if Tag.QUOTE in tags:
        state = "direct" if state == "quoted" else "quoted"
    elif Tag.LINE_END in tags or (Tag.CLAUSE_END in tags and state == "indirect"):
        state = "direct"
    elif Tag.REPORTER in tags and state == "direct":
        state = "indirect"
    return state, tags if state == "direct" else tags | Tag.REPORTED, ()


def _negation_step(tokens_left: int, tags: Tag) -> Arc:
    """Tag up to `NEGATION_WINDOW` tokens after a negator as negated, within the same clause."""
    if Tag.NEGATOR in tags:
        return NEGATION_WINDOW, tags, ()
    if Tag.CLAUSE_END in tags or not tokens_left:
        return 0, tags, ()
    return tokens_left - 1, tags | Tag.NEGATED, ()


def _get_mitigating_context(tags: Tag) -> str | None:
    return (
        "reported"
        if Tag.REPORTED in tags
        else "negated" if Tag.NEGATED in tags else None
    )


def _insult_step(seen_insult: bool, tags: Tag) -> Arc:
    """Emit weights for insults, with an extra weight for each subsequent insult in a clause."""
    if not tags & (Tag.INSULT | Tag.MILD_INSULT):
        return seen_insult and Tag.CLAUSE_END not in tags, tags, ()
    if context := _get_mitigating_context(tags):
        return seen_insult, tags, (f"{context}_insult",)
    weight = "insult" if Tag.INSULT in tags else "mild_insult"
    return (
        True,
        tags | Tag.ABUSIVE,
        (weight, "piled_insult") if seen_insult else (weight,),
    )


def _threat_step(state: tuple[bool, int], tags: Tag) -> Arc:
    """Emit a weight for a violent verb with a target, and another if the clause states intent."""
    seen_intent, tokens_left = state
    if Tag.CLAUSE_END in tags:
        return (False, 0), tags, ()
    if Tag.VIOLENCE in tags:
        return (seen_intent, VICTIM_WINDOW), tags, ()
    if not (tokens_left and Tag.TARGET in tags):
        return (seen_intent or Tag.INTENT in tags, max(tokens_left - 1, 0)), tags, ()
    if context := _get_mitigating_context(tags):
        return (seen_intent, 0), tags, (f"{context}_threat",)
    has_intent = seen_intent or Tag.INTENT in tags
    return (
        (seen_intent, 0),
        tags | Tag.ABUSIVE,
        ("threat", "intended_threat")[: 1 + has_intent],
    )


def _target_step(seen: Tag, tags: Tag) -> Arc:
    """Emit the `aimed` weight at the end of an abusive clause that also contains a target."""
    targeted_abuse = Tag.TARGET | Tag.ABUSIVE
    if Tag.CLAUSE_END in tags:
        return Tag.PLAIN, tags, ("aimed",) if seen == targeted_abuse else ()
    return seen | (tags & targeted_abuse), tags, ()


ABUSE_TRANSDUCER = reduce(
    compose,
    [
        Transducer("direct", _reported_speech_step),
        Transducer(0, _negation_step),
        Transducer(False, _insult_step),
        Transducer((False, 0), _threat_step),
        Transducer(Tag.PLAIN, _target_step),
    ],
)


class CompiledTransducer:
    """A transition table over a transducer's reachable states, requiring one lookup per token."""

    def __init__(self, transducer: Transducer, alphabet: Iterable[int]):
        alphabet = set(alphabet)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs: list[dict[int, tuple[int, tuple[str, ...]]]] = []
        for state in states:
            self.arcs.append({})
            for symbol in alphabet:
                next_state, _, weights = transducer.step(state, Tag(symbol))
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1][symbol] = state_ids[next_state], weights
        self.clause_end = Tag.CLAUSE_END.value

    def matched_clauses(
        self, symbols: Iterable[int]
    ) -> Iterator[tuple[slice, list[str]]]:
        """Yield the token range and weight names of each clause that emits at least one weight."""
        state, start, clause_weights = 0, 0, []
        for position, symbol in enumerate(symbols):
            state, weights = self.arcs[state][symbol]
            clause_weights += weights
            if symbol & self.clause_end:
                if clause_weights:
                    yield slice(start, position), clause_weights
                start, clause_weights = position + 1, []
