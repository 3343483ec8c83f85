"""Lexicon-and-rules sentiment scoring, labels and type weights.

The scorer follows the published rule-based method for social-media text
(Hutto and Gilbert, ICWSM 2014) on *cleaned* text:

* tokens are the space-separated pieces of the text; a token's word drops
  leading and trailing ``. , ! ? ' -``;
* a word's valence is its lexicon value, or 0;
* for each word with a valence, the three preceding words first act as
  boosters (push the valence away from zero) or dampeners (toward zero), by a
  step that shrinks with distance; then each negator among them (a listed
  negator, or any word ending in ``n't``) flips and shrinks it;
* valences before the first ``but`` are halved and later ones scaled by 1.5;
* the sum moves away from zero for ``!`` and ``?`` marks, and is normalised
  to ``s / sqrt(s*s + alpha)``, rounded to four decimals.

Scoring is one row-local column: the words of each text are looked up in hash
tables that travel with the job, a batch of texts at a time, and no shuffle is
needed.  That also makes the scorer usable unchanged on a stream.  The lexicon
is a dimension table that does not grow with the comments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Modifier kinds.
BOOSTER, DAMPENER, NEGATOR = "booster", "dampener", "negator"
NEGATOR_SUFFIX = "n't"
BUT_WORD = "but"
# Characters a token loses at either end before lookup.
STRIP_CHARS = ".,!?'-"


@dataclass(frozen=True)
class ScoringRules:
    """Constants of the scoring rules; each is a keyword so callers can tune it."""

    # Booster or dampener step at distance 1, 2 and 3 before the scored word.
    modifier_steps: tuple[float, float, float] = (0.293, 0.2784, 0.2637)
    negation_factor: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclaim_step: float = 0.292
    exclaim_max: int = 4
    question_step: float = 0.18
    question_many: float = 0.96
    normaliser: float = 15.0
    digits: int = 4


DEFAULT_RULES = ScoringRules()


@dataclass(frozen=True)
class SentimentLexicon:
    """The valence of each term and the kind of each modifier word, ready for row-local scoring."""

    valences: dict[str, float]
    modifiers: dict[str, str]

    @classmethod
    def from_frames(cls, lexicon: DataFrame, modifiers: DataFrame) -> "SentimentLexicon":
        """Build from a ``(term, mean_valence)`` and a ``(term, kind)`` table."""
        valences = lexicon.select("term", F.col("mean_valence").cast("double")).filter("mean_valence <> 0")
        kinds = modifiers.select("term", "kind").filter(F.col("kind").isin(BOOSTER, DAMPENER, NEGATOR))
        return cls(dict(map(tuple, valences.collect())), dict(map(tuple, kinds.collect())))


def sentiment_score(text: str, lexicon: SentimentLexicon, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Score of cleaned text from -1 to 1; null or blank text scores 0.0."""
    valences, modifiers = lexicon.valences, lexicon.modifiers
    # Plain values: the workers need not have this module.
    steps, negation, before_but, after_but = rules.modifier_steps, rules.negation_factor, rules.before_but, rules.after_but
    exclaim_step, exclaim_max, normaliser = rules.exclaim_step, rules.exclaim_max, rules.normaliser
    question_step, question_many = rules.question_step, rules.question_many

    def adjusted(words: list[str], at: int) -> float:
        """The valence of the word ``at`` after the modifiers among the three words before it."""
        v = valences[words[at]]
        before = words[max(at - len(steps), 0) : at][::-1]
        kinds = [NEGATOR if word.endswith(NEGATOR_SUFFIX) else modifiers.get(word) for word in before]
        for kind, step in zip(kinds, steps):
            if kind == BOOSTER:
                v += -step if v < 0 else step
            elif kind == DAMPENER:
                v -= -step if v < 0 else step
        for kind in kinds:
            if kind == NEGATOR:
                v *= negation
        return v

    def score(text: str | None) -> float:
        words = [token.strip(STRIP_CHARS) for token in (text or "").split(" ") if token]
        valued = [at for at, word in enumerate(words) if word in valences]
        if not valued:
            return 0.0
        but_at = words.index(BUT_WORD) if BUT_WORD in words else None
        total = 0.0
        for at in valued:
            v = adjusted(words, at)
            if but_at is not None and at != but_at:
                v *= before_but if at < but_at else after_but
            total += v
        if total == 0:
            return 0.0
        marks = text.count("?")
        emphasis = min(text.count("!"), exclaim_max) * exclaim_step
        emphasis += question_many if marks > 3 else marks * question_step if marks > 1 else 0.0
        total += -emphasis if total < 0 else emphasis
        return total / math.sqrt(total * total + normaliser)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(text) for text in texts.to_pylist()], pa.float64())

    return F.coalesce(F.round(F.arrow_udf(scores, "double")(F.col(text)), rules.digits), F.lit(0.0))


def add_sentiment_score(
    df: DataFrame,
    lexicon: SentimentLexicon,
    text: str = "content_clean",
    out: str = "sentiment_score",
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """``df`` plus ``out``, the score of ``text``."""
    return df.withColumn(out, sentiment_score(text, lexicon, rules))


def sentiment_label(score: Column | str, positive: float = 0.05, negative: float = -0.05) -> Column:
    """``positive`` at or above ``positive``, ``negative`` at or below ``negative``, else ``neutral``."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= positive, "positive").when(s <= negative, "negative").otherwise("neutral")


def type_weight(type_col: Column | str, weights: dict[str, float] | None = None, default: float = 1.0) -> Column:
    """Weight by exact, case-sensitive message type; any other type or null gets ``default``."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    weights = {"comment": 1.5} if weights is None else weights
    out = None
    for name, w in weights.items():
        out = F.when(t == name, F.lit(float(w))) if out is None else out.when(t == name, F.lit(float(w)))
    return F.lit(float(default)) if out is None else out.otherwise(F.lit(float(default)))
