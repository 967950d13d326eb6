"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import hash_sample, is_held_out, read_corpus_table

#: Documents a model learns from at most; trigrams are hashed to 2 ** HASH_BITS columns.
TRAINING_ROWS = 20_000
HASH_BITS = 14
#: Languages a model tells apart at most, the most frequent ones; this bounds the broadcast matrix.
MOST_LANGUAGES = 500
UNKNOWN = "und"

_MAYBE_LETTER = re.compile(r"[^\W\d_]")
#: Characters hashed at a time; longer texts are read in overlapping parts.
_PART = 1 << 20


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions, superscripts and other numerals are not."""
    return any(found.group().isalpha() for found in _MAYBE_LETTER.finditer(text))


def hashed_trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (columns, starts, rows): the hashed trigrams of whole lower-cased texts, where each
    text part begins in them, and the text it belongs to."""
    parts, rows, held = [], [], 0

    def hashed():
        chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        mixed = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77) + chars[2:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        keep = np.ones(len(chars), dtype=bool)
        keep[ends - 1] = keep[ends - 2] = False
        columns = (mixed >> np.uint32(32 - HASH_BITS))[keep[:-2]]
        return columns, np.concatenate([[0], np.cumsum(sizes - 2)[:-1]]), np.array(rows)

    for row, text in enumerate(texts):
        text = f" {text.lower()} "
        for at in range(0, len(text) - 2, _PART):
            part = text[at:at + _PART + 2]
            if held and held + len(part) > _PART:
                yield hashed()
                parts, rows, held = [], [], 0
            parts.append(part)
            rows.append(row)
            held += len(part)
    if parts:
        yield hashed()


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language and log probabilities by language and hashed trigram."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language and posterior probability of each text; ``und`` and 0 without a letter or a model."""
        texts = [t or "" for t in texts]
        sums = np.tile(self.priors, (len(texts), 1))
        if self.languages:
            for columns, starts, rows in hashed_trigrams(texts):
                for at, table in enumerate(self.log_probabilities):
                    np.add.at(sums[:, at], rows, np.add.reduceat(table[columns], starts))
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        known = np.array([bool(self.languages) and has_letter(t) for t in texts], dtype=bool)
        return pd.DataFrame({
            "lang_pred": [self.languages[best[i]] if k else UNKNOWN for i, k in enumerate(known)],
            "score": np.where(known, score, 0.0) if self.languages else np.zeros(len(texts))})


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from (text, lang) rows; rows without text or language are ignored.

    Trigrams are counted where the rows are; only sums by language and column
    reach the driver.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).toPandas()
    languages = tuple(sorted(sizes["lang"]))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, 1 << HASH_BITS)))

    def count(batches):
        counts = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                into = counts.setdefault(lang, np.zeros(1 << HASH_BITS, dtype=np.int64))
                for columns, _, _ in hashed_trigrams(list(part["text"])):
                    into += np.bincount(columns, minlength=len(into))
        for lang, found in counts.items():
            columns = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "column": columns, "n": found[columns]})

    counted = (rows.where(F.col("lang").isin(*languages)).mapInPandas(count, "lang string, column long, n long")
               .groupBy("lang", "column").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), 1 << HASH_BITS), smoothing)
    table[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["column"].to_numpy(int)] += counted["n"]
    priors = np.log(sizes.set_index("lang")["n"].reindex(languages).to_numpy(float) / sizes["n"].sum())
    return LanguageModel(languages, priors, np.log(table / table.sum(axis=1, keepdims=True)))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Column of struct(lang_pred, score) for whole texts, with the model's matrix broadcast."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(list(texts))

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: (doc_id, held_out, lang_pred, score)."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    learned = documents.where(~is_held_out() & F.col("lang").isNotNull())
    model = learn_languages(hash_sample(learned, "doc_id", TRAINING_ROWS))
    found = documents.select("doc_id", predicted_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", is_held_out().alias("held_out"), "p.lang_pred", "p.score")
