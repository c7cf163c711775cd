"""A grammar of abusive clauses, composed from five weighted finite-state transducers.

Each transducer reads one symbol per token, emits one, and multiplies the token's weight by the arc
weight. The first two detect insults and threats. The others reweight those matches for targeting,
negation and reported speech. So "you are an idiot" scores higher than the word alone, while
"you are not an idiot" and "he called me an idiot" score much lower. First-person reports and
negated conditions are not discounted: "I told you I will hurt you" and "if you don't pay I will
hurt you" keep their full weight.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes, followed by the symbols that only transducers emit."""

    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    SPEAKER = auto()
    FILLER = auto()
    CONDITION = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    MENACE = auto()
    ATTACK = auto()


class _SpeakerState(Enum):
    """Whether the current token is the author's own speech, reported speech or a quotation."""

    OWN = auto()
    AFTER_SPEAKER = auto()
    REPORTED = auto()
    QUOTED = auto()


END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)

# English words and punctuation for each class. Insults in any language are learnt from labels.
CLASS_TOKENS = {
    Symbol.INSULT: (
        "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile jackass "
        "loser losers moron moronic morons nitwit scum scumbag stupid"
    ).split(),
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter".split(),
    Symbol.INTENT: "deserve deserves going gonna i'll let's shall should we'll will".split(),
    Symbol.HARM: "beat burn choke hang hurt kill lynch murder punch shoot stab strangle".split(),
    Symbol.TARGET: "u ur y'all you you're your yours yourself yourselves".split(),
    Symbol.SPEAKER: "i i'd i've we we'd we've".split(),
    Symbol.FILLER: "already had have just".split(),
    Symbol.CONDITION: "if unless".split(),
    Symbol.NEGATION: (
        "ain't aren't can't cannot didn't doesn't don't isn't neither never no nobody nor not "
        "shouldn't wasn't weren't won't wouldn't"
    ).split(),
    Symbol.REPORT: (
        "accused called calling calls claimed claims replied said says shouted threatened told "
        "wrote yelled"
    ).split(),
    Symbol.QUOTE: ['"'],
    Symbol.PAUSE: [",", ":"],
    Symbol.CLAUSE_END: [".", "!", "?", ";", "but", "however"],
    Symbol.LINE_END: ["\n"],
}

# The scope, in following tokens, of an INTENT, a MENACE and a NEGATION symbol.
_INTENT_REACH = 4
_MENACE_REACH = 3
_NEGATION_REACH = 5

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, symbol) -> (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(states: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = other.step(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[list[tuple[int, float]]]:
        """Build the transition table, indexed by reachable state and input symbol.

        Each cell holds the next state's ID and the arc weight, or 0 if the output is not ATTACK.
        """
        state_ids = {self.start: 0}
        states = [self.start]
        rows = []
        for state in states:
            rows.append([])
            for symbol in Symbol:
                next_state, output, weight = self.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                rows[-1].append(
                    (state_ids[next_state], weight if output == Symbol.ATTACK else 0.0)
                )
        return rows


@dataclass(frozen=True)
class AbuseGrammar:
    """The grammar's arc weights. Each multiplies an attack's weight, which is 1 for a bare insult.

    Every transducer resets to its start state at the end of a line.
    """

    intensified: float = 1.5
    threat: float = 2.0
    aimed: float = 2.0
    negated: float = 0.05
    reported: float = 0.1

    def stages(self) -> list[Transducer]:
        """Return the transducers in order. Each reads the output of the previous one."""
        return [
            Transducer(False, self._insults),
            Transducer(1, self._threats),
            Transducer((False, 0), self._targets),
            Transducer((False, 0), self._negations),
            Transducer(_SpeakerState.OWN, self._reports),
        ]

    def composed(self) -> Transducer:
        """Compose all stages into a single transducer."""
        return reduce(Transducer.then, self.stages())

    def _insults(self, after_intensifier: bool, symbol: Symbol) -> Arc:
        """Emit ATTACK for an insult, with a higher weight directly after an intensifier."""
        if symbol == Symbol.INSULT:
            return False, Symbol.ATTACK, self.intensified if after_intensifier else 1.0
        return symbol == Symbol.INTENSIFIER, symbol, 1.0

    def _threats(self, scope: int, symbol: Symbol) -> Arc:
        """Emit MENACE for a harm verb that is in the scope of an intent or starts a clause."""
        if symbol == Symbol.HARM and scope:
            return 0, Symbol.MENACE, 1.0
        if symbol in (*END_SYMBOLS, Symbol.QUOTE):
            return 1, symbol, 1.0
        return (
            _INTENT_REACH if symbol == Symbol.INTENT else max(scope - 1, 0),
            symbol,
            1.0,
        )

    def _targets(self, state: tuple[bool, int], symbol: Symbol) -> Arc:
        """Upweight attacks in clauses that address someone. MENACE needs a target to be ATTACK."""
        has_target, scope = state
        if symbol in END_SYMBOLS:
            return (False, 0), symbol, 1.0
        if symbol == Symbol.TARGET and scope:
            return (True, 0), Symbol.ATTACK, self.threat * self.aimed
        weight = self.aimed if has_target and symbol == Symbol.ATTACK else 1.0
        scope = _MENACE_REACH if symbol == Symbol.MENACE else max(scope - 1, 0)
        return (has_target or symbol == Symbol.TARGET, scope), symbol, weight

    def _negations(self, state: tuple[bool, int], symbol: Symbol) -> Arc:
        """Downweight attacks in the scope of a negation.

        The scope is the next few tokens up to a pause, plus all of any threat that starts there.
        In a conditional, it ends where the consequent begins: at a SPEAKER or INTENT symbol.
        """
        in_conditional, scope = state
        weight = self.negated if scope and symbol == Symbol.ATTACK else 1.0
        starts_consequent = in_conditional and symbol in (Symbol.SPEAKER, Symbol.INTENT)
        if starts_consequent or symbol in (*END_SYMBOLS, Symbol.PAUSE):
            return (False, 0), symbol, weight
        if symbol == Symbol.MENACE and scope:
            return (in_conditional, _MENACE_REACH), symbol, weight
        scope = _NEGATION_REACH if symbol == Symbol.NEGATION else max(scope - 1, 0)
        return (in_conditional or symbol == Symbol.CONDITION, scope), symbol, weight

    def _reports(self, state: _SpeakerState, symbol: Symbol) -> Arc:
        """Downweight attacks from a reporting verb to the end of the clause or quotation.

        A quotation is only discounted if it opens after a reporting verb. Reporting verbs with a
        first-person subject are ignored, as in "I already said", but passive "I was called" counts.
        """
        is_reported = state in (_SpeakerState.REPORTED, _SpeakerState.QUOTED)
        weight = self.reported if is_reported and symbol == Symbol.ATTACK else 1.0
        if symbol == Symbol.QUOTE:
            state = (
                _SpeakerState.QUOTED
                if state is _SpeakerState.REPORTED
                else _SpeakerState.OWN
            )
        elif symbol == Symbol.LINE_END or (
            symbol in END_SYMBOLS and state is not _SpeakerState.QUOTED
        ):
            state = _SpeakerState.OWN
        elif symbol == Symbol.REPORT and state is _SpeakerState.OWN:
            state = _SpeakerState.REPORTED
        elif not is_reported and symbol != Symbol.FILLER:
            state = (
                _SpeakerState.AFTER_SPEAKER
                if symbol == Symbol.SPEAKER
                else _SpeakerState.OWN
            )
        return state, symbol, weight
