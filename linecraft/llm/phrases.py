"""Collocations: phrases of two to four words that occur more often than their parts explain.

Three passes read the texts. The first two keep Misra-Gries summaries of hashed phrases, one for each
range of hashes; their capacity exceeds the number of phrases divided by the least count, so every
frequent phrase survives. The second looks only at phrases whose shorter parts survived the first. The last
pass counts the survivors exactly, as text.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.llm.shingles import mixed
from linecraft.sources.workspace import materialize, new_run_dir

LONGEST = 4
LEAST_COUNT = 30
#: Bits of the filter that carries survivors to the next pass: 16 MB, however many there are.
FILTER_BITS = 27
#: Counters that one summary holds at most, which decides the number of hash ranges of a large corpus.
CAPACITY = 2_000_000
#: Phrases that a task counts before it sends them on, and bytes of text that it looks at together.
_HELD = 2_000_000
_AT_ONCE = 1 << 20
#: Hashes that a summary lets wait at least, before it adds them to its counters.
_WAITING = 1 << 14

#: A-Z in lower case, tabs as blanks, and every character that ends a piece as a line feed.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_BYTES = np.random.default_rng(4).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, b, dtype=np.uint64)), dtype=np.uint64)
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


@dataclass
class Words:
    """The words of several texts: their hashes, byte spans in ``data``, pieces and texts."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray

    def phrases(self, lengths: range, frequent: np.ndarray | None = None, known: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, first word, hash) of all phrases of ``lengths`` within pieces.

        Phrases of up to ``known`` words, and what contains them, are left out if ``frequent`` lacks them.
        """
        hashes, able = self.hashes, np.ones(len(self.hashes), dtype=bool)
        for n in range(1, min(lengths.stop, len(self.hashes) + 1)):
            if n > 1:
                last = len(self.hashes) - n + 1
                able = able[:last] & able[1:] & (self.piece[:last] == self.piece[n - 1:])
                hashes = mixed(hashes[:last] * np.uint64(_BASE) + self.hashes[n - 1:])
            if n <= known:
                able &= passes(frequent, hashes)
            if n in lengths:
                at = np.flatnonzero(able)
                yield n, at, hashes[at]


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def words_of(texts: list[bytes], languages: np.ndarray) -> Words:
    """The words of plain texts; equal words of different languages have different hashes."""
    data = b"\n".join([*texts, b""])
    codes = np.frombuffer(data, dtype=np.uint8)
    gap = (codes == 32) | (codes == 10)
    after_gap = np.append(True, gap[:-1]) if len(codes) else gap
    starts, ends = np.flatnonzero(~gap & after_gap), np.flatnonzero(gap & ~after_gap)
    power, inverse = _powers(1 << max(len(codes), _AT_ONCE).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * power[:len(codes)], dtype=np.uint64))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return Words(data, mixed((sums[ends] - sums[starts]) * inverse[starts] ^ languages[text]), starts, ends,
                 np.cumsum(codes == 10)[starts], text)


def _portions(batch: pd.DataFrame) -> Iterator[tuple[Words, list[str]]]:
    """The words of a batch in portions of bounded size, and the language of each text.

    Longer texts are cut where a piece ends, which no phrase crosses.
    """
    texts, languages, held = [], [], 0

    def portion() -> tuple[Words, list[str]]:
        codes = {name: int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") for name in set(languages)}
        return words_of(texts, np.array([codes[name] for name in languages], dtype=np.uint64)), languages

    for text, language in zip(batch["text"], batch["lang"]):
        text, at = (text or b"").translate(_PLAIN), 0
        while at < len(text):
            to = len(text) if len(text) - at <= _AT_ONCE else text.find(b"\n", at + _AT_ONCE) + 1 or len(text)
            texts.append(text[at:to])
            languages.append(language)
            held, at = held + to - at, to
            if held >= _AT_ONCE:
                yield portion()
                texts, languages, held = [], [], 0
    if texts:
        yield portion()


@dataclass
class Summary:
    """A Misra-Gries summary of weighted hashes: at most ``capacity`` counters, each too low by no more than ``lost``.

    Summaries are merged by adding one's counters to the other. Never lets ``lost`` reach ``least``; where hashes fall so
    unevenly that it would, there are more counters instead.
    """

    capacity: int
    least: int
    lost: int = 0
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    waiting: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    size: int = 0

    def add_later(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Keep these hashes until those waiting outnumber the counters, then add them together.

        So many small lots don't sort all counters again each time.
        """
        self.waiting.append((hashes, counts))
        self.size += len(hashes)
        if self.size > max(len(self.hashes), _WAITING):
            self.add_waiting()

    def add_waiting(self) -> None:
        """Add all that ``add_later`` has kept."""
        if self.waiting:
            hashes, counts = map(np.concatenate, zip(*self.waiting))
            self.waiting, self.size = [], 0
            self.add(hashes, counts)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        hashes, counts = np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts])
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
        self.hashes, self.counts = hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(first) > self.capacity:
            cut = int(np.partition(self.counts, len(first) - self.capacity - 1)[len(first) - self.capacity - 1])
            if self.lost + cut < self.least:
                kept = self.counts > cut
                self.lost, self.hashes, self.counts = self.lost + cut, self.hashes[kept], self.counts[kept] - cut

    def frequent(self) -> np.ndarray:
        """Every hash that can have occurred ``least`` times."""
        return self.hashes[self.counts + self.lost >= self.least]


def phrase_totals(texts: DataFrame) -> np.ndarray:
    """How many phrases of one, two, ... ``LONGEST`` words all texts have."""
    def count(batches):
        totals = np.zeros(LONGEST, dtype=np.int64)
        for batch in batches:
            for words, _ in _portions(batch):
                for n in range(1, LONGEST + 1):
                    totals[n - 1] += int((words.piece[n - 1:] == words.piece[:max(0, len(words.piece) - n + 1)]).sum())
        yield pd.DataFrame({"n": np.arange(LONGEST), "phrases": totals})

    found = texts.mapInPandas(count, "n int, phrases long").groupBy("n").agg(F.sum("phrases").alias("phrases")).collect()
    return np.array([r.phrases for r in sorted(found)] or [0] * LONGEST)


def surviving_phrases(texts: DataFrame, lengths: range, frequent: np.ndarray | None, total: int, least: int,
                      capacity: int = CAPACITY) -> np.ndarray:
    """A filter with the bits of all phrases of ``lengths`` that occur ``least`` times, and of few others.

    ``total`` is the number of these phrases, repeats included. Each task sends one summary per range of
    hashes, with all it has counted; the summaries of a range are merged under its capacity. They hold 32 bits of each hash
    besides those of the range: phrases that agree in them are counted together, which can only let more survive. What is
    sent to the driver and back to the tasks has a fixed size.
    """
    spark = texts.sparkSession
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (least * capacity) + 1)
    bits = min(FILTER_BITS - 3, (wanted - 1).bit_length())
    ranges, slots = 1 << bits, 1 << (FILTER_BITS - bits)
    room = total // (least * ranges) + 1
    shared = spark.sparkContext.broadcast(frequent)

    def summarize(batches):
        held, size = Summary(2**62, least), 0
        waiting = []

        def sent():
            edges = np.searchsorted(held.hashes, np.arange(ranges, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, int)
            for at, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(held.hashes)))):
                if a < b:
                    short = ((held.hashes[a:b] << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([short], pa.list_(pa.int32())),
                                                      pa.array([held.counts[a:b]], pa.list_(pa.int64()))], ["range", "hashes", "counts"])

        for batch in batches:
            for words, _ in _portions(batch.to_pandas()):
                waiting += [hashes for _, _, hashes in words.phrases(lengths, shared.value, lengths.start - 1)]
                size = sum(map(len, waiting))
                if size > _HELD:
                    hashes = np.concatenate(waiting)
                    held.add(hashes, np.ones(len(hashes), dtype=np.int64))
                    waiting = []
                    if len(held.hashes) > _HELD:
                        yield from sent()
                        held = Summary(2**62, least)
        if waiting:
            hashes = np.concatenate(waiting)
            held.add(hashes, np.ones(len(hashes), dtype=np.int64))
        yield from sent()

    def merge(batches):
        merged = defaultdict(lambda: Summary(room, least))
        for batch in batches:
            for at, hashes, counts in zip(batch["range"].to_pylist(), batch["hashes"], batch["counts"]):
                merged[at].add_later(hashes.values.to_numpy().view(np.uint32).astype(np.uint64), counts.values.to_numpy().copy())
        for at, summary in merged.items():
            summary.add_waiting()
            marks = np.zeros(slots, dtype=bool)
            marks[(summary.frequent() >> np.uint64(32 - FILTER_BITS + bits)).astype(np.int64)] = True
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(marks, bitorder="little").tobytes()])],
                                             ["range", "bits"])

    found = (texts.mapInArrow(summarize, "range int, hashes array<int>, counts array<long>")
             .repartition(ranges, "range").mapInArrow(merge, "range int, bits binary"))
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    # One job merges all ranges side by side; a local iterator would merge them one after another.
    for row in found.collect():
        out[row["range"] * (slots >> 3):][:slots >> 3] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, capacity: int = CAPACITY) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases of up to ``LONGEST`` words that occur ``least`` times in
    their language. The phrase '' of no words has the number of all words.

    Words are runs of characters other than blanks and tabs, with A-Z lower-cased; phrases don't cross
    line breaks or the characters ``.,;:!?``. A null text is empty, a null language is ``und``.
    """
    texts = documents.select(F.col("text").cast("binary").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    totals = phrase_totals(texts)
    short = surviving_phrases(texts, range(1, 3), None, int(totals[:2].sum()), least, capacity)
    long = surviving_phrases(texts, range(3, LONGEST + 1), short, int(totals[2:].sum()), least, capacity)
    shared = documents.sparkSession.sparkContext.broadcast(short | long)

    def count(batches):
        for batch in batches:
            for words, languages in _portions(batch):
                rows = [pd.DataFrame({"lang": languages, "phrase": "", "words": 0, "n": np.bincount(words.text, minlength=len(languages))})]
                for n, at, hashes in words.phrases(range(1, LONGEST + 1), shared.value, LONGEST):
                    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    spans = zip(words.starts[at[first]].tolist(), words.ends[at[first] + n - 1].tolist())
                    rows.append(pd.DataFrame({"lang": [languages[t] for t in words.text[at[first]].tolist()],
                                              "phrase": [b" ".join(words.data[a:b].split()).decode() for a, b in spans],
                                              "words": n, "n": counts}))
                yield pd.concat(rows)

    return (texts.mapInPandas(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most: int = 2_000, capacity: int = CAPACITY) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases of two to four words.

    A phrase that occurs a times, at least ``least``, is cut in two where its parts, with l and r occurrences, explain it
    best: the score is the lowest 2,000,000 * a / (l + r), rounded down. Phrases that mostly occur inside a longer one
    (80 of 100 times) are left out. Ties go to the more frequent phrase, then to the smaller one in byte order; n is the
    number of all words of the language. Repeated rows count as often as they occur; an empty table has no phrases.
    """
    counts = materialize(phrase_counts(documents, least, capacity), new_run_dir(documents.sparkSession, "phrases"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.where("words between 1 and 3")
    part = lambda side, n: parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    words = F.split("phrase", " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    # Decimals hold the products, which can exceed 64 bits.
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = (phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
              .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer")))
    own = F.expr("longer is null or 100 * cast(longer as decimal(19,0)) < 80 * cast(a as decimal(19,0))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left").where(own).select("lang", "phrase", "a", "cut.*")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language over all documents."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
