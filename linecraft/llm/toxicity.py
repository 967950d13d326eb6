"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

A Levenshtein automaton runs along the lexicon's trie, so one pass over a word
finds the terms it misspells. A window around each hit tells insults from quoted
or reported speech, and a logistic model turns the two sums into a score.
"""

from __future__ import annotations

import bisect
import functools
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import hash_sample, is_held_out, read_corpus_table
from linecraft.sources.workspace import materialize, new_run_dir

#: Labelled documents a model learns from at most, and terms its lexicon keeps at most.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 2_000
TOXIC_FROM = 0.3

_WORD = re.compile(r"\w+")
_WINDOW = 60
#: Quotations within one line; marks are paired from its start.
_QUOTATION = re.compile(r'"[^"\n]*"|“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»|‹[^›\n]*›')
#: Words that announce somebody else's words, in the languages of the corpus.
_REPORTING = re.compile(r"\b(said|says|wrote|writes|quoted?|called|reported|sagte|schrieb|nannte|a dit|écrit|dijo|escribió)\b")
_CACHED_WORDS = 200_000
_CACHED_STATES = 100_000


def allowed_errors(term: str) -> int:
    """Spelling errors a term may be matched with: none up to 4 letters, one up to 9, then two."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class LexiconAutomaton:
    """Finds the lexicon term nearest to a word within its allowed edit distance.

    A state is the set of trie nodes a prefix can have reached, each with its
    fewest errors. States and transitions are built when first needed; most
    words die after two or three characters.
    """

    def __init__(self, terms):
        self.children, self.budget, self.term = [{}], [0], [None]
        for term in sorted(set(terms)):
            node, errors = 0, allowed_errors(term)
            self.budget[0] = max(self.budget[0], errors)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                    self.term.append(None)
                node = self.children[node][char]
                self.budget[node] = max(self.budget[node], errors)
            self.term[node] = term
        self.cache = {}
        self._forget_states()

    def _forget_states(self) -> None:
        self.ids, self.states, self.steps, self.accepts = {}, [], [], []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding nodes reached by leaving out letters; -1 if none is left."""
        todo = list(reached.items())
        while todo:
            node, errors = todo.pop()
            for child in self.children[node].values():
                if errors < self.budget[child] and errors + 1 < reached.get(child, 99):
                    reached[child] = errors + 1
                    todo.append((child, errors + 1))
        if not reached:
            return -1
        key = tuple(sorted(reached.items()))
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = [(e, self.term[n]) for n, e in key if self.term[n] and e <= allowed_errors(self.term[n])]
            self.accepts.append(min(ends, default=None))
        return self.ids[key]

    def _step(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}
        for node, errors in self.states[state]:
            if errors < self.budget[node]:
                reached[node] = min(errors + 1, reached.get(node, 99))
            for letter, child in self.children[node].items():
                cost = errors + (letter != char)
                if cost <= self.budget[child]:
                    reached[child] = min(cost, reached.get(child, 99))
        self.steps[state][char] = to = self._state(reached)
        return to

    def nearest(self, word: str) -> tuple[int, str] | None:
        """(errors, term) of the nearest term, the first in order among equals; None if there is none."""
        if word in self.cache:
            return self.cache[word]
        if len(self.states) >= _CACHED_STATES:
            self._forget_states()
        state = self.start
        for char in word:
            to = self.steps[state].get(char)
            state = self._step(state, char) if to is None else to
            if state < 0:
                break
        if len(self.cache) >= _CACHED_WORDS:
            self.cache.clear()
        self.cache[word] = found = self.accepts[state] if state >= 0 else None
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, ordinary words that resemble one, and the weights (bias, abuse, quotation)."""

    terms: tuple[str, ...] = ()
    exempt: frozenset[str] = frozenset()
    weights: tuple[float, float, float] = (-3.0, 2.5, 0.3)


@functools.lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    return LexiconAutomaton(terms)


def is_quoted(text: str, start: int, end: int, quotations: list[tuple[int, int]]) -> bool:
    """Whether a hit stands in a quotation that begins and ends within its window, or after a reporting word there."""
    at = bisect.bisect_right(quotations, (start, len(text))) - 1
    inside = at >= 0 and start - _WINDOW <= quotations[at][0] and end <= quotations[at][1] - 1 <= end + _WINDOW
    return inside or bool(_REPORTING.search(text[max(0, start - _WINDOW):start]))


def hit_sums(text: str | None, model: ToxicityModel) -> tuple[float, float]:
    """Sums over a whole text's hits, used as abuse and quoted; a misspelt hit counts less than an exact one."""
    lowered = (text or "").lower()
    nearest = _automaton(model.terms).nearest
    hits = {w: h for w in set(_WORD.findall(lowered)) if (h := nearest(w)) and not (h[0] and w in model.exempt)}
    sums = [0.0, 0.0]
    if hits:
        quotations = [m.span() for m in _QUOTATION.finditer(lowered)]
        for match in _WORD.finditer(lowered):
            if hit := hits.get(match.group()):
                sums[is_quoted(lowered, *match.span(), quotations)] += 1 - hit[0] / len(hit[1])
    return sums[0], sums[1]


def toxicity_sums(text: Column, model: ToxicityModel) -> Column:
    """Column of struct(abuse, quoted)."""
    @F.pandas_udf("abuse double, quoted double")
    def sums(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([hit_sums(t, model) for t in texts], columns=["abuse", "quoted"], dtype=float)

    return sums(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from 0 to 1; a null or empty text scores like one without hits."""
    bias, abuse, quoted = model.weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([hit_sums(t, model) for t in texts], dtype=float).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-(bias + np.log1p(sums) @ np.array([abuse, quoted])))))

    return score(text)


def _one_of_each_family(rows: DataFrame) -> DataFrame:
    """Drops most copies: of the rows with one label whose three-word sequences have the same smallest
    hash, one stays. Else the rare words of a toxic text with many copies would look like terms."""
    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        words = [t.split() for t in texts]
        return pd.Series([min((zlib.crc32(" ".join(w[i:i + 3]).encode("utf-8", "replace"))
                               for i in range(max(1, len(w) - 2)))) for w in words], dtype="int64")

    return rows.withColumn("family", smallest("text")).dropDuplicates(["toxic", "family"]).drop("family")


def learn_toxicity(labelled: DataFrame, least_documents: int = 4, least_share: float = 0.005) -> ToxicityModel:
    """Learn the lexicon and the weights from (text, toxic 0/1) rows.

    A term is a word that toxic documents hold far more often than others (a log
    odds ratio over three standard errors), in at least ``least_documents`` and
    ``least_share`` of them. Rows without a text or label are ignored; without
    both labels, or words that tell them apart, the model has no terms and finds no text toxic.
    """
    rows = _one_of_each_family(labelled.where("toxic in (0, 1) and text is not null")
                               .select("text", F.col("toxic").cast("int").alias("toxic")))
    rows = materialize(rows, new_run_dir(rows.sparkSession, "toxicity"))
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"), F.lit(1)))
    counts = (rows.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (totals[1] + 1)) - F.log((F.col("good") + 0.5) / (totals[0] + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    least = max(least_documents, least_share * totals[1])
    found = (counts.where((F.col("bad") >= least) & (F.length("word") >= 3) & (F.col("bad") > 3 * F.col("good")))
             .where(odds / error > 3).orderBy(F.desc("bad"), "word").limit(LEXICON_TERMS))
    terms = tuple(sorted(r["word"] for r in found.collect()))
    if not terms:
        return ToxicityModel()

    @F.pandas_udf("boolean")
    def resembles(texts: pd.Series) -> pd.Series:
        nearest = _automaton(terms).nearest
        return pd.Series([bool(h := nearest(w)) and h[0] > 0 for w in texts], dtype=bool)

    ordinary = counts.where((F.col("good") > 0) & resembles("word")).orderBy(F.desc("good"), "word").limit(10 * LEXICON_TERMS)
    model = ToxicityModel(terms, frozenset(r["word"] for r in ordinary.collect()))
    return ToxicityModel(model.terms, model.exempt, _fit(
        rows.select("toxic", toxicity_sums(F.col("text"), model).alias("s"))
        .groupBy("toxic", F.round("s.abuse", 1).alias("abuse"), F.round("s.quoted", 1).alias("quoted"))
        .agg(F.count("*").alias("n")).toPandas(), ToxicityModel().weights))


def _fit(table: pd.DataFrame, prior: tuple[float, float, float]) -> tuple[float, float, float]:
    """Logistic weights by Newton's method, drawn towards ``prior`` where the rows say little."""
    x = np.column_stack([np.ones(len(table)), np.log1p(table[["abuse", "quoted"]].to_numpy(float))])
    y, n, start = table["toxic"].to_numpy(float), table["n"].to_numpy(float), np.array(prior)
    w, hold = start.copy(), np.diag([0.5, 0.5, 5.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (p - y)) + hold @ (w - start)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + hold, gradient)
        w -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def learn_from_corpus(spark: SparkSession, data_dir: str, most: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most about ``most`` labelled documents outside the held-out quarter.

    An id with several labels counts as toxic if one of them says so.
    """
    labels = read_corpus_table(spark, data_dir, "labels").where("toxic is not null").where(~is_held_out())
    labels = hash_sample(labels, "doc_id", most).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return learn_toxicity(documents.join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted)."""
    model = learn_from_corpus(spark, data_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = documents.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
