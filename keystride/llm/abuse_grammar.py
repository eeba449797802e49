"""A grammar for detecting abusive clauses, composed of five weighted transducers over word classes.

The first two tag insults and threats. The next two down-weight tags that are negated or in reported speech.
The last accepts clauses with exactly one tag and weights them by whether the abuse has a target.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, reduce

from keystride.llm.transducers import ONE, Arc, Transducer, Weight

WORD = "word"
SLUR = "slur"
INTENSIFIER = "intensifier"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
INSULT, THREAT = _MARKS = "insult", "threat"
_WORD_CLASSES = (
    WORD,
    SLUR,
    INTENSIFIER,
    INTENT,
    HARM,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
)
_SYMBOLS = (*_WORD_CLASSES, *_MARKS)

# Closed word classes for English, German, French and Spanish. Slurs are an open class and are learned instead.
_WORDS_BY_CLASS = {
    INTENSIFIER: "absolute bloody complete damn fucking such total utter verdammter espèce sale maldito pedazo",
    INTENT: "i'll we'll will shall gonna going should werde werden vais allons voy vamos",
    HARM: "beat burn destroy hurt kill murder punch shoot stab strangle töten umbringen frapper tuer golpear matar",
    TARGET: "you you're your yourself he he's him she she's her they they're them du dich dir tu toi vous tú eres",
    NEGATION: "not never no nobody ain't aren't don't isn't wasn't won't nicht kein keine niemals pas jamais nunca",
    REPORT: "called claimed claims quoted said says told wrote nannte sagt sagte dit disait dice dijo",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}
WORD_TO_CLASS = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
# Scope of an intent, negation or target, in words.
_SCOPE_WORDS = 4


@dataclass(frozen=True)
class GrammarWeights:
    """The multiplier that each rule applies to a clause's score."""

    insult: float = 0.9
    strong_insult: float = 1.0
    threat: float = 0.95
    negated: float = 0.15
    reported: float = 0.25
    untargeted_insult: float = 0.5
    untargeted_threat: float = 0.1

    def of(self, rule: str) -> Weight:
        return Weight(getattr(self, rule), (rule,))


@lru_cache(maxsize=4)
def build_abuse_grammar(weights: GrammarWeights) -> Transducer:
    """Compose the five rule transducers into one."""
    return reduce(Transducer.compose, build_rule_transducers(weights))


def build_rule_transducers(weights: GrammarWeights) -> list[Transducer]:
    """Build the five rule transducers, in the order they are applied."""
    return [
        builder(weights)
        for builder in (
            _build_insult_transducer,
            _build_threat_transducer,
            _build_negation_transducer,
            _build_reported_speech_transducer,
            _build_target_transducer,
        )
    ]


def _build_insult_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that tags slurs as insults, weighted as strong up to two words after an intensifier."""

    def transition(scope: int, symbol: str) -> Iterable[Arc]:
        if symbol == SLUR:
            yield Arc(INSULT, 0, weights.of("strong_insult" if scope else "insult"))
        else:
            yield Arc(symbol, 2 if symbol == INTENSIFIER else max(scope - 1, 0))

    return Transducer.from_rule(_WORD_CLASSES, 0, transition)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally tags a harm verb as a threat when it closely follows an intent word."""

    def transition(scope: int, symbol: str) -> Iterable[Arc]:
        if symbol == HARM and scope:
            yield Arc(THREAT, 0, weights.of("threat"))
        yield Arc(symbol, _remaining_scope(symbol, INTENT, scope))

    return Transducer.from_rule(_SYMBOLS, 0, transition)


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights tags that closely follow a negation with no pause in between."""

    def transition(scope: int, symbol: str) -> Iterable[Arc]:
        weight = weights.of("negated") if scope and symbol in _MARKS else ONE
        yield Arc(symbol, _remaining_scope(symbol, NEGATION, scope), weight)

    return Transducer.from_rule(_SYMBOLS, 0, transition)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights tags inside quotation marks or after a reporting verb."""

    def transition(state: str, symbol: str) -> Iterable[Arc]:
        if symbol == QUOTE:
            yield Arc(symbol, "own" if state == "quoted" else "quoted")
        elif state != "quoted" and symbol in (REPORT, PAUSE):
            yield Arc(symbol, "told" if symbol == REPORT else "own")
        else:
            yield Arc(
                symbol,
                state,
                weights.of("reported") if state != "own" and symbol in _MARKS else ONE,
            )

    return Transducer.from_rule(_SYMBOLS, "own", transition)


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that accepts exactly one tag, at full weight if a target closely precedes or follows it."""

    def transition(state: tuple[str, int], symbol: str) -> Iterable[Arc]:
        status, scope = state
        if symbol in _MARKS:
            if status == "nothing":
                yield Arc(symbol, ("aimed", 0) if scope else (symbol, _SCOPE_WORDS))
        elif symbol == TARGET and status == "nothing":
            yield Arc(symbol, (status, _SCOPE_WORDS))
        elif symbol == TARGET and scope:
            yield Arc(symbol, ("aimed", 0))
        else:
            yield Arc(symbol, (status, max(scope - 1, 0)))

    def final_weight(state: tuple[str, int]) -> Weight | None:
        status, _ = state
        if status in _MARKS:
            return weights.of(f"untargeted_{status}")
        return ONE if status == "aimed" else None

    return Transducer.from_rule(_SYMBOLS, ("nothing", 0), transition, final_weight)


def _remaining_scope(symbol: str, trigger: str, scope: int) -> int:
    """Return how many words remain in the scope of the most recent ``trigger``. A pause ends the scope."""
    if symbol == trigger:
        return _SCOPE_WORDS
    return 0 if symbol == PAUSE else max(scope - 1, 0)
