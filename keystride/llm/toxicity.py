"""Score text toxicity from the clauses that match the abuse grammar.

An untrained model uses a short list of English slurs. Training on labelled documents learns slurs
in other languages and the weight of each grammar rule.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    xxhash64,
)

from keystride.llm.abuse_grammar import (
    WORD_TO_CLASS,
    HARM,
    QUOTE,
    SLUR,
    WORD,
    GrammarWeights,
    build_abuse_grammar,
)
from keystride.llm.documents import apply_text_udf
from keystride.llm.slur_lexicon import (
    SEED_SLURS,
    WORD_PATTERN,
    smoothed_toxic_rate,
    folded,
    expand_terms,
    learn_slurs,
)
from keystride.llm.staging import stage
from keystride.sources.scratch import temporary_directory

THRESHOLD = 0.3

_TOKEN_PATTERN = re.compile(WORD_PATTERN.pattern + r"""|[,:"“”„«»]""")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;]+")
_QUOTE_PATTERN = re.compile(
    "|".join(
        token for token, token_class in WORD_TO_CLASS.items() if token_class == QUOTE
    )
)


class ClauseMatch(NamedTuple):
    """A lowercased matching clause with its weight, the grammar rules that applied, and its slurs."""

    clause: str
    weight: float
    rules: tuple[str, ...]
    slurs: tuple[str, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer defined by a slur lexicon and grammar rule weights.

    Attributes:
        slurs: the weight of each slur. A term ending in ``*`` is a stem matching any longer word with that prefix.
        lone_word: the score multiplier for a text whose only match is a single untargeted, learned slur.
            Such words often have a harmless meaning too.
    """

    slurs: Mapping[str, float] = field(default_factory=SEED_SLURS.copy)
    weights: GrammarWeights = GrammarWeights()
    lone_word: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` label (0 or 1) in ``labels``, joined on ``doc_id``.

        At most ``max_labelled`` labels are sampled, by a hash of the id. Null labels are ignored, and a
        document with conflicting labels counts as toxic. Returns the untrained model if there are no labels.
        """
        valid_labels = labels.filter(col("toxic").isNotNull()).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_labelled
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        with temporary_directory(docs.sparkSession, "toxicity") as temp_dir:
            deduplicated = texts.groupBy("doc_id", "toxic").agg(
                F.max("text").alias("text")
            )
            sample = stage(deduplicated, f"{temp_dir}/sample")
            return _learn_weights(
                sample, cls(learn_slurs(sample, f"{temp_dir}/counts"))
            )

    def matches(self, text: str) -> list[ClauseMatch]:
        """Return the highest-weight match of each matching clause. An unclosed quote extends to the end of its line."""
        matches = []
        grammar = build_abuse_grammar(self.weights)
        for line in filter(self._may_match, folded(text).split("\n")):
            in_quote = 0
            for clause in _CLAUSE_END_PATTERN.split(line):
                if self._may_match(clause):
                    tokens = ['"'] * in_quote + _TOKEN_PATTERN.findall(clause)
                    if best := grammar.best_path(map(self._readings, tokens)):
                        matches.append(
                            ClauseMatch(
                                clause.strip(),
                                *best,
                                tuple(filter(self._slur_weight, tokens)),
                            )
                        )
                in_quote = (in_quote + len(_QUOTE_PATTERN.findall(clause))) % 2
        return matches

    def score(self, text: str) -> float:
        """Return the probability that at least one matched clause is abusive, assuming independence (noisy-OR)."""
        matches = self.matches(text)
        if _is_single_word_match(matches):
            return self.lone_word * matches[0].weight
        return 1 - math.prod((1 - match.weight for match in matches), start=1.0)

    def _readings(self, token: str) -> list[tuple[str, float]]:
        default = (WORD_TO_CLASS.get(token, WORD), 1.0)
        weight = self._slur_weight(token)
        return [default, (SLUR, weight)] if weight else [default]

    def _slur_weight(self, token: str) -> float:
        return (
            max(self.slurs.get(term, 0.0) for term in expand_terms(token))
            if self._may_match(token)
            else 0.0
        )

    def _may_match(self, text: str) -> bool:
        return next(self._triggers.iter(text), None) is not None

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        """An Aho-Corasick prefilter for slurs and harm words. The grammar needs at least one of them to match."""
        automaton = ahocorasick.Automaton()
        for term in [
            *self.slurs,
            *(
                word
                for word, token_class in WORD_TO_CLASS.items()
                if token_class == HARM
            ),
        ]:
            automaton.add_word(term.rstrip("*"), True)
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text of each input row, without a shuffle.

    Text that is null, empty or has no matching clause scores 0. Ids are passed through unchanged.
    """
    return docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))


def extract_toxic_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``clause``, ``weight``, ``rules`` and ``slurs`` for each match, to explain the scores."""
    match_type = "array<struct<clause string, weight double, rules array<string>, slurs array<string>>>"
    matches = apply_text_udf(
        docs.sparkSession,
        lambda text: model.matches(text.decode(errors="replace")),
        match_type,
    )
    return docs.select("doc_id", inline(matches))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    return apply_text_udf(
        spark, lambda text: model.score(text.decode(errors="replace")), "double"
    )


def _is_single_word_match(matches: list[ClauseMatch]) -> bool:
    match matches:
        case [ClauseMatch(rules=rules, slurs=[slur])]:
            return "untargeted_insult" in rules and slur not in SEED_SLURS
    return False


def _learn_weights(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Adjust each rule's weight toward the toxic rate of the documents where it applies to every match."""

    def get_common_rules(text: bytes) -> list[str]:
        matches = model.matches(text.decode(errors="replace"))
        if _is_single_word_match(matches):
            return ["lone_word"]
        return (
            list(set.intersection(*[set(match.rules) for match in matches]))
            if matches
            else []
        )

    rule = explode(
        apply_text_udf(sample.sparkSession, get_common_rules, "array<string>")
    )
    counts = (
        sample.select(rule.alias("rule"), "toxic")
        .groupBy("rule")
        .agg(count_if("toxic"), count("*"))
    )
    weights = asdict(model.weights) | {"lone_word": model.lone_word}
    for name, toxic, total in counts.collect():
        weights[name] = smoothed_toxic_rate(weights[name], toxic, total)
    return ToxicityModel(
        model.slurs,
        lone_word=weights.pop("lone_word"),
        weights=GrammarWeights(**weights),
    )
