"""Score documents for toxicity with a weighted grammar over clauses.

Small transducers read the words of a sentence side by side: one remembers a
target (someone is addressed or spoken of), one a negation, one reported
speech, one a threat that lacks its target so far, and one writes out insults
and threats. Composed into one machine, they say of every insult whether it is
aimed at somebody, denied or merely quoted. Commas, colons and quotation marks
don't end what they remember.
What each of these is worth, and which further words and word stems insult, is
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import map_texts, read_documents
from tillsight.session import write_table
from tillsight.sources.tables import read_table

#: Labelled documents that the lexicon and the weights are learned from, at most.
SAMPLE_ROWS = 20_000
#: Words and stems that the lexicon learns, at most.
LEXICON_SIZE = 20_000
STEM_LENGTHS = (4, 5, 6, 7, 8, 9, 10, 12)
#: A stem must be this telling (a log-likelihood ratio) and this much more likely in toxic texts (log odds).
MIN_EVIDENCE = 20.0
MIN_ODDS = 2.5

#: Words of each class in English, German, French and Spanish.
INSULTS = "idiot moron loser scum trash stupid pathetic disgusting worthless clown imbecile bastard dumb idioten trottel dummkopf abschaum " \
          "arschloch crétin connard abruti ordure imbécile estúpido basura escoria inútil"
THREATS = "kill hurt destroy strangle stab murder töten umbringen schlagen tuer frapper matar golpear"
TARGETS = "you your yours he she they him her them u du dein dich ihr sie tu ton toi vous votre él ella tú usted ustedes"
NEGATIONS = "not never no isn aren wasn don nicht kein keine nie pas jamais aucun nunca jamás"
REPORTS = "said says wrote called quoted reported alleged sagte schrieb nannte dit écrit appelé dijo escribió llamó"
WORD_CLASSES = ("other", "insult", "threat", "target", "negation", "report")
_CLASSES = {word: kind for kind, words in
            (("insult", INSULTS), ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words.split()}

_CLAUSE = re.compile(r"[^.;!?\n]+")
_WORD = re.compile(r"\w+")

#: What the machine can say of an insult or threat, with the weight assumed before any label is seen.
OUTPUTS = {"insult": 1.0, "aimed insult": 1.2, "denied insult": 0.4, "quoted insult": 0.5, "aimed threat": 1.5}
_FEATURES = [*OUTPUTS, "share"]
_PRIOR = np.array([-2.0, *OUTPUTS.values(), 0.0])


def memory(kind: str, span: int) -> dict[tuple[int, str], int]:
    """Transitions of a machine that remembers a word of ``kind`` for the next ``span`` words."""
    table = {(state, word): max(state - 1, 0) for state in range(span + 1) for word in WORD_CLASSES}
    return table | {(state, kind): span for state in range(span + 1)}


def compose(**machines: dict[tuple[int, str], int]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str | None]]:
    """One machine out of the memories: from state and word class to next state and output.

    A threat may name its target before or after it, and is written out once.
    """
    target, negation, report, threat = (machines[kind] for kind in ("target", "negation", "report", "threat"))
    states = [sorted({state for state, _ in machine}) for machine in (target, negation, report, threat)]
    table = {}
    for t, n, r, h in product(*states):
        for word in WORD_CLASSES:
            said, pending = None, threat[h, word]
            if word == "insult":
                said = "denied insult" if n else "quoted insult" if r else "aimed insult" if t else "insult"
            elif word == "threat" and (n or r):
                pending = 0
            elif (word == "threat" and t) or (word == "target" and h):
                said, pending = "aimed threat", 0
            table[(t, n, r, h), word] = (target[t, word], negation[n, word], report[r, word], pending), said
    return table


GRAMMAR = compose(target=memory("target", 4), negation=memory("negation", 5), report=memory("report", 8), threat=memory("threat", 3))


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems with their log odds, and the weight of each output of the grammar."""

    stems: dict[str, float]
    weights: np.ndarray

    def __post_init__(self):
        heads = {stem[: STEM_LENGTHS[0]] for stem in self.stems} | {w[: STEM_LENGTHS[0]] for w, kind in _CLASSES.items() if kind in ("insult", "threat")}
        object.__setattr__(self, "_heads", heads)

    def strength(self, word: str) -> float:
        """Log odds of the word's most telling stem; 0 for words that do not insult."""
        known = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
        return max(known, MIN_ODDS if _CLASSES.get(word) == "insult" else 0.0)

    def features(self, text: str | None) -> list[float]:
        """Summed strength of each output over the clauses of the text, and their share of all words."""
        lower = (text or "").lower()
        heads, head = self._heads, STEM_LENGTHS[0]
        words = _WORD.findall(lower)
        sums: Counter[str] = Counter()
        if any(word[:head] in heads for word in words):
            for clause in _CLAUSE.findall(lower):
                own = _WORD.findall(clause)
                if any(word[:head] in heads for word in own):
                    self._read(own, sums)
        return [*(sums[name] for name in OUTPUTS), 100 * sum(sums.values()) / (len(words) + 20)]

    def _read(self, clause: list[str], sums: Counter[str]) -> None:
        state = (0, 0, 0, 0)
        for word in clause:
            strength = self.strength(word)
            state, said = GRAMMAR[state, "insult" if strength else _CLASSES.get(word, "other")]
            if said:
                sums[said] += strength or MIN_ODDS

    def score(self, text: str | None) -> float:
        return float(_probability(np.array([self.features(text)]), self.weights)[0])


def _inputs(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.log1p(features)])


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_inputs(features) @ weights, -30, 30)))


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression that stays near the prior weights where labels say little (Newton's method)."""
    weights, x = _PRIOR.copy(), _inputs(features)
    for _ in range(50):
        p = _probability(features, weights)
        gradient = x.T @ (p - toxic) + pull * (weights - _PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights)), gradient)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of about ``rows`` labelled documents outside the held-out fifth, chosen by hash.

    Copies of a text would make all its words look telling, so of those that share their longest word the one with the smallest id is kept.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, rows / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    longest = F.array_max(F.transform(F.split("text", r"\s+"), lambda word: F.struct(F.length(word), word)))
    return (
        docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
        .groupBy(longest.alias("longest")).agg(F.min(F.struct("doc_id", "text", "toxic")).alias("kept")).select("kept.*")
    )


def learn_stems(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Word beginnings that occur in toxic documents far more often than in others, with their log odds."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.array(*map(F.lit, STEM_LENGTHS)), lambda n: n <= F.length(w)), lambda n: F.substr(w, F.lit(1), n)))))
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}
    counts = sample.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b, expected = F.col("a"), F.col("b"), (F.col("a") + F.col("b")) / (toxic + clean)
    evidence = 2 * (a * F.log(a / (expected * toxic)) + F.when(b > 0, b * F.log(b / (expected * clean))).otherwise(0.0))
    odds = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    telling = counts.filter(a > 2).select("stem", odds.alias("odds"), evidence.alias("evidence"))
    best = telling.filter((F.col("odds") >= MIN_ODDS) & (F.col("evidence") >= MIN_EVIDENCE)).orderBy(F.desc("evidence"), "stem").limit(size)
    return {row["stem"]: row["odds"] for row in best.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents; without toxic labels the built-in words and weights hold."""
    sample = write_table(labelled_sample(docs, labels, rows), "toxicity-sample")
    draft = ToxicityModel(learn_stems(sample), _PRIOR)
    features = map_texts(sample, "features array<double>", lambda texts: [[draft.features(text) for text in texts]])
    # One short row per sampled document, so the bound on the sample bounds what the driver receives.
    known = features.join(sample.select("doc_id", "toxic"), "doc_id").orderBy("doc_id").select("features", "toxic").toPandas()
    if known["toxic"].nunique() < 2:
        return draft
    return ToxicityModel(draft.stems, fit_weights(np.stack(known["features"]), known["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` per row, from 0 to 1. Null and empty texts get the score of a text without any insult."""
    return map_texts(docs, "score double", lambda texts: [[model.score(text) for text in texts]])


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out fifth marked for judging the model."""
    docs = read_documents(spark, tables_dir)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
