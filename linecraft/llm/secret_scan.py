"""Secret scans: fixed patterns, plus a character convolutional network over every other candidate.

The network reads a candidate and the text on both sides in overlapping windows, and
the window most like a secret decides. It learns from findings of
the fixed patterns and from strings that look alike but are none (phone numbers,
addresses, card numbers), and reports candidates above a threshold that keeps a
required recall on labelled findings it has not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import hash_sample, read_corpus_table

#: Documents that labelled findings are taken from at most, and findings a network learns from at most.
TRAINING_DOCUMENTS = 20_000
TRAINING_FINDINGS = 4_000
#: Characters of the longest candidate that a network learns from, which bounds the driver's memory; scans have no such limit.
TRAINING_LENGTH = 1_024
REQUIRED_RECALL = 0.98

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}=*")
_DIGIT = re.compile(r"[0-9]")

_SIDE, _WIDTH, _STEP, _KERNEL, _FILTERS = 16, 64, 16, 5, 16
_GROUPS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
           " ", "\n", "=", ":", "\"'", "_", "-", ".", "/", "+", "@")
_CLASS = np.full(128, len(_GROUPS), dtype=np.int64)
for _at, _chars in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _chars]] = _at
_CLASSES = len(_GROUPS) + 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find; leftmost and without overlap within a kind."""
    spans = []
    lowered = text.lower()
    if any(h in lowered for h in _ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Unbroken strings of at least 12 characters that hold a digit."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m.group())]


def with_context(text: str, start: int, end: int) -> str:
    """A whole candidate with the text on both sides, at least one window wide; the candidate always begins at the same place."""
    after = text[start:max(end + _SIDE, start + _WIDTH - _SIDE)]
    return (text[max(0, start - _SIDE):start].rjust(_SIDE) + after).ljust(_WIDTH)


def context_windows(context: str) -> list[str]:
    """Overlapping windows of equal width over all of ``context``; the last one ends where it ends."""
    last = len(context) - _WIDTH
    return [context[i:i + _WIDTH] for i in (*range(0, last, _STEP), last)]


def _encoded(windows: list[str]) -> np.ndarray:
    """One row of kernel-wide one-hot character classes for each position of each window."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, _WIDTH)
    classes = _CLASS[np.minimum(codes, 127)]
    hot = np.eye(_CLASSES, dtype=np.float32)[classes]
    return np.concatenate([hot[:, k:_WIDTH - _KERNEL + 1 + k] for k in range(_KERNEL)], axis=2)


@dataclass(frozen=True)
class SecretNetwork:
    """Convolution, maximum over positions, logistic output, calibration and threshold."""

    kernel: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float]
    threshold: float

    def raw(self, contexts: list[str]) -> np.ndarray:
        """The highest output over the windows of each context."""
        highest = np.full(len(contexts), -np.inf)
        windows = ((n, window) for n, context in enumerate(contexts) for window in context_windows(context))
        while part := list(islice(windows, 1000)):
            owners, texts = zip(*part)
            hidden = np.maximum((_encoded(texts) @ self.kernel + self.offset).max(axis=1), 0)
            np.maximum.at(highest, list(owners), hidden @ self.output[1:] + self.output[0])
        return highest

    def probability(self, contexts: list[str]) -> np.ndarray:
        """Calibrated probability that each context's candidate is a secret."""
        scale, shift = self.calibration
        return 1 / (1 + np.exp(-np.clip(scale * self.raw(contexts) + shift, -30, 30)))


def train_network(contexts: list[str], labels: np.ndarray, recall: float = REQUIRED_RECALL,
                  passes: int = 12, seed: int = 7) -> SecretNetwork | None:
    """Train by gradient descent on two thirds of the findings; calibrate and set the threshold on the rest.

    In each step a finding is represented by its window with the highest output, as in
    scans. The threshold is the highest probability that still keeps ``recall`` of the
    remaining secrets. None if either label has fewer than six findings.
    """
    labels = np.asarray(labels, dtype=np.float32)
    if min(labels.sum(), len(labels) - labels.sum()) < 6:
        return None
    random = np.random.default_rng(seed)
    order = np.concatenate([random.permutation(np.flatnonzero(labels == v)) for v in (0, 1)])
    rest, fit = order[::3], np.setdiff1d(order, order[::3])
    windows = [context_windows(contexts[i]) for i in fit]
    y = labels[fit]
    kernel = random.normal(0, 0.2, (_KERNEL * _CLASSES, _FILTERS)).astype(np.float32)
    offset, output = np.zeros(_FILTERS, np.float32), random.normal(0, 0.2, _FILTERS + 1).astype(np.float32)
    for _ in range(passes):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)):
            x = _encoded([window for i in rows for window in windows[i]])
            found = x @ kernel + offset
            outputs = np.maximum(found.max(axis=1), 0) @ output[1:] + output[0]
            ends = np.cumsum([len(windows[i]) for i in rows])
            chosen = [end - len(part) + part.argmax() for end, part in zip(ends, np.split(outputs, ends[:-1]))]
            x, found = x[chosen], found[chosen]
            at = found.argmax(axis=1)
            top = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
            hidden = np.maximum(top, 0)
            wrong = (1 / (1 + np.exp(-(hidden @ output[1:] + output[0]))) - y[rows]) / len(rows)
            back = wrong[:, None] * output[1:] * (top > 0)
            seen = x[np.arange(len(rows))[:, None], at]
            kernel -= 0.5 * np.einsum("nfd,nf->df", seen, back)
            offset -= 0.5 * back.sum(axis=0)
            output -= 0.5 * np.concatenate([[wrong.sum()], hidden.T @ wrong]).astype(np.float32)
    network = SecretNetwork(kernel, offset, output, (1.0, 0.0), 0.5)
    raw, truth = network.raw([contexts[i] for i in rest]), labels[rest]
    scale, shift = 1.0, 0.0
    for _ in range(200):
        wrong = 1 / (1 + np.exp(-np.clip(scale * raw + shift, -30, 30))) - truth
        scale, shift = scale - 0.1 * float((wrong * raw).mean()) - 0.001 * (scale - 1), shift - 0.1 * float(wrong.mean())
    network = SecretNetwork(kernel, offset, output, (scale, shift), 0.5)
    secrets = np.sort(network.probability([contexts[i] for i in rest])[truth == 1])
    return SecretNetwork(kernel, offset, output, (scale, shift), float(secrets[int((1 - recall) * len(secrets))]))


def labelled_findings(documents: DataFrame) -> DataFrame:
    """(context, label) of every candidate of up to ``TRAINING_LENGTH`` characters: 1 where a fixed pattern covers any of it, else 0.

    Each candidate counts twice, once without the text before it, so that the network
    also learns to tell secrets that no keyword announces.
    """
    def find(batches):
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                known = pattern_spans(text)
                for a, b in candidate_spans(text):
                    if b - a > TRAINING_LENGTH:
                        continue
                    label = int(any(s < b and a < e for _, s, e in known))
                    context = with_context(text, a, b)
                    rows += [(context, label), (" " * _SIDE + context[_SIDE:], label)]
            yield pd.DataFrame(rows, columns=["context", "label"])

    return documents.select("text").mapInPandas(find, "context string, label int")


def learn_secrets(documents: DataFrame, most: int = TRAINING_FINDINGS) -> SecretNetwork | None:
    """A network trained on at most ``most`` distinct findings of ``documents``, half of each label if there are enough."""
    findings = labelled_findings(documents).distinct()
    parts = [findings.where(F.col("label") == v).orderBy(F.xxhash64("context"), "context").limit(most // 2) for v in (0, 1)]
    rows = parts[0].unionByName(parts[1]).toPandas()
    return train_network(list(rows["context"]), rows["label"].to_numpy())


def find_secrets(text: Column, network: SecretNetwork | None) -> Column:
    """Array of struct(kind, start, end) for whole texts, by start and kind; code points, end exclusive.

    A candidate becomes a ``learned`` span if no fixed pattern covers any of it
    and the network puts it at or above its threshold. Null texts have no spans.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pd.Series) -> pd.Series:
        found, asked = [], []
        for row, text in enumerate(texts):
            found.append(pattern_spans(text) if text else [])
            if network and text:
                asked += [(row, a, b, with_context(text, a, b)) for a, b in candidate_spans(text)
                          if not any(s < b and a < e for _, s, e in found[-1])]
        if asked:
            for (row, a, b, _), p in zip(asked, network.probability([x[3] for x in asked])):
                if p >= network.threshold:
                    found[row].append(("learned", a, b))
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in sorted(x, key=lambda s: (s[1], KINDS.index(s[0])))]
                          for x in found])

    return spans(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans and the list of all spans."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    network = learn_secrets(hash_sample(documents, "doc_id", TRAINING_DOCUMENTS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return (documents.select("doc_id", find_secrets(F.col("text"), network).alias("found"))
            .select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                    F.sha2(listed(F.filter("found", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans")))
