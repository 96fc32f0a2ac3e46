"""Scoring texts for toxicity with a weighted finite-state clause grammar.

A first transducer turns words into symbols: insult, threat, target, negation,
reported speech, sentence end or other. A second one reads the symbols and marks
clauses, so that an insult counts differently when it is aimed at somebody,
negated or only reported. A text's score comes from its heaviest clause of each kind.

Insults are a short list of known words plus stems learned from labelled texts;
weights of stems and of clause kinds are fitted to the same texts. The fit sees
at most ``SAMPLE_PER_LABEL`` texts of each label, the ones with the least hashes.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.session import materialize

SAMPLE_PER_LABEL = 4_000
STEM_LENGTHS = range(4, 11)
CACHED_WORDS = 300_000
KNOWN_INSULT = 4.0

INSULTS = """idiot moron stupid pathetic worthless disgusting loser scum imbecile bastard
dummkopf vollidiot abschaum versager arschloch widerlich connard imbécile salaud ordure minable
estúpido imbécil cabrón escoria inútil""".split()
THREATS = """kill murder destroy hurt strangle töten umbringen vernichten tuer détruire égorger
matar destruir degollar""".split()
TARGETS = """you your they he she him them du ihr euch sie tu vous toi ils lui usted ustedes ellos""".split()
NEGATIONS = """not never no isn't aren't nicht kein keine nie pas jamais aucun nunca jamás tampoco""".split()
REPORTS = """said says called wrote quoted sagte nannte schrieb zitierte dit appelé écrivait dijo llamó escribió""".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, END, OTHER = "ivtnr.o"
SYMBOLS = {w: s for words, s in ((REPORTS, REPORT), (NEGATIONS, NEGATION), (TARGETS, TARGET), (THREATS, THREAT)) for w in words}
TOKENS = re.compile(r"[^\W\d_]+(?:'t)?|[.!?\n]")
CLAUSES = re.compile(
    "(?P<reported>r[^.i]{0,6}i)|(?P<negated>n[^.i]{0,3}i)|(?P<threat>v[^.]{0,2}t)"
    "|(?P<targeted>t[^.irnv]{0,4}i|i[^.irnv]{0,4}t)|(?P<plain>i)")
KINDS = ("plain", "targeted", "threat", "reported", "negated")
# What each kind weighs before any label is seen, after the constant and before the number of clauses.
PRIOR = np.array([-3.0, 4.0, 5.0, 5.0, 1.0, 1.0, 0.0])


@dataclass(frozen=True)
class Model:
    """Weights of insult stems (a whole word ends in ``$``) and of clause kinds."""

    stems: dict[str, float]
    weights: tuple[float, ...]


class Grammar:
    """The two transducers over one set of stems."""

    def __init__(self, stems: dict[str, float]):
        self._stems = stems
        self._seen = _Seen(self)

    def insult(self, word: str) -> float:
        """The weight of the heaviest stem that the word starts with, or 0."""
        stems = self._stems
        return max([stems.get(word + "$", 0.0), *(stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word))])

    def features(self, text: str) -> list[float]:
        """A constant, the heaviest clause of each kind, and the logarithm of the number of clauses."""
        words = TOKENS.findall(text.lower())
        symbols = "".join(map(self._seen.__getitem__, words))
        heaviest = dict.fromkeys(KINDS, 0.0)
        n = 0
        if INSULT in symbols or THREAT in symbols:
            for clause in CLAUSES.finditer(symbols):
                kind, at = clause.lastgroup, clause.group().find(INSULT)
                weight = KNOWN_INSULT if at < 0 else self.insult(words[clause.start() + at])
                heaviest[kind] = max(heaviest[kind], weight / KNOWN_INSULT)
                n += 1
        return [1.0, *heaviest.values(), float(np.log1p(n))]


class _Seen(dict):
    """The symbol of each word met, forgotten when they become too many."""

    def __init__(self, grammar: Grammar):
        super().__init__()
        self._grammar = grammar

    def __missing__(self, word: str) -> str:
        if word in ".!?\n":
            symbol = END
        else:
            symbol = SYMBOLS.get(word) or (INSULT if self._grammar.insult(word) else OTHER)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = symbol
        return symbol


def _stems_of(words: list[str]) -> set[str]:
    return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)} | {w + "$" for w in words if len(w) > 2}


def learn_stems(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Stems that set toxic texts apart, with their log likelihood ratios. Texts are given as their distinct words.

    Stems are chosen one by one for the texts they explain. A text counts half as
    much each time a chosen stem explains it, so words that merely come along in
    copies of one text add nothing.
    """
    least = max(3, len(toxic) // 200)
    in_toxic = Counter(s for words in toxic for s in _stems_of(words.split(" ")))
    candidates = {s for s, n in in_toxic.items() if n >= least}
    in_clean: Counter[str] = Counter()
    for words in clean:
        in_clean.update(_stems_of(words.split(" ")) & candidates)
    ratio = {s: float(np.log((in_toxic[s] + 0.5) / (len(toxic) + 1)) - np.log((in_clean[s] + 0.5) / (len(clean) + 1))) for s in candidates}
    names = sorted((s for s in candidates if ratio[s] > 2.5), key=lambda s: (-len(s), s))
    if not names:
        return {}
    place = {s: i for i, s in enumerate(names)}
    holds = np.zeros((len(toxic), len(names)), np.float32)
    for row, words in enumerate(toxic):
        holds[row, [place[s] for s in _stems_of(words.split(" ")) if s in place]] = 1
    open_texts = np.ones(len(toxic), np.float32)
    usable = np.array([min(ratio[s], 6.0) for s in names], np.float32)
    chosen: dict[str, float] = {}
    while True:
        gain = open_texts @ holds
        best = int((gain * usable).argmax())
        if gain[best] < least or not usable[best]:
            return chosen
        name = names[best]
        chosen[name] = ratio[name]
        open_texts[holds[:, best] > 0] /= 2
        bare = name.rstrip("$")
        for other, i in place.items():
            if bare.startswith(other.rstrip("$")) or (name == bare and other.startswith(name)):
                usable[i] = 0


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards ``PRIOR``."""
    w = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (p - toxic) + pull * (w - PRIOR)
        w -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(w)), gradient)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Learn a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels, ids and texts are left out. Without any labels the known words and prior weights serve alone.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    least = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for t in (0, 1)]
    sample = materialize(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(least[0].unionByName(least[1])), "doc_id").select("text", "toxic"))
    words = F.array_join(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)), " ")
    texts: tuple[list[str], list[str]] = ([], [])
    for row in sample.select("toxic", words.alias("words")).collect():
        texts[row["toxic"]].append(row["words"])
    stems = {w + "$": KNOWN_INSULT for w in INSULTS} | learn_stems(texts[1], texts[0])

    rows = sample.select("toxic", features_column(F.col("text"), stems).alias("x")).collect()
    x = np.array([r["x"] for r in rows], float).reshape(-1, len(PRIOR))
    return Model(stems, tuple(fit_weights(x, np.array([r["toxic"] for r in rows], float))))


def features_column(text: Column, stems: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        grammar = Grammar(stems)
        return pa.array([grammar.features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return features(text)


def toxicity_score(text: Column, model: Model) -> Column:
    """The score of a text column from 0 to 1, likely toxic from 0.5; null counts as the empty text."""
    x = features_column(text, model.stems)
    return F.aggregate(F.zip_with(x, F.array(*map(F.lit, model.weights)), lambda a, b: a * b), F.lit(0.0),
                       lambda s, v: s + v, lambda s: 1 / (1 + F.exp(-s)))


def drop_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more; all columns stay."""
    return docs.where(toxicity_score(docs["text"], model) < least)
