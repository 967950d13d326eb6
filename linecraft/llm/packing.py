"""Best-fit packing of tokenized documents into fixed-length sequences by linear grouping.

Only the number of pieces of each length decides a packing, so it is worked out on
that table: at most one row per possible length, whatever the size of the corpus.
Large lengths are rounded up within groups of equal cardinality, few-size
configurations are filled for the groups, the real lengths take the rounded ones'
places, and small pieces go where they fit best. The pieces then look up their places
by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.sources.workspace import materialize, new_run_dir

SEQUENCE_TOKENS = 2048
#: Groups of large lengths; a length is large from this part of a sequence on.
GROUPS = 800
LARGE_FROM = 8
SEPARATOR_ID = 0
TOKENIZER_FILE, SPARE_TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The vocabulary's one special token, which texts can hold, and the run of blanks from which on the faster encoder may fail.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
LONG_BLANKS = 100_000

#: The split pattern that belongs to the vocabulary file.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def text_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a whole text; the string of a special token has that token's id."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, TOKENIZER_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    spare = functools.cache(lambda: Tokenizer.from_file(os.path.join(folder, SPARE_TOKENIZER_FILE)))
    blanks = re.compile(r"\s{%d}" % LONG_BLANKS)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANKS and blanks.search(text):
            return spare().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def tokenized_pieces(documents: DataFrame, tokenizer_dir: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's ids with a closing separator.

    A document longer than ``tokens`` is cut so that every piece but the first is
    full. A null text counts as empty: one piece that holds the separator.
    """
    def cut(batches):
        encode = text_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(np.array([*encode(text or ""), SEPARATOR_ID], dtype="<u4").tobytes())
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    to = at + ((total - at) % tokens or tokens)
                    rows.append((doc_id, piece, at, to - at, zlib.crc32(ids[4 * at:4 * to])))
                    at, piece = to, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass
class Packing:
    """Places: pieces ``first`` to ``first + count`` of a length go to as many sequences from ``sequence`` on, at ``offset``."""

    sequences: int
    places: pd.DataFrame


def _fillings(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """For every sum up to ``capacity`` that the sizes can make, the size added last; 0 where none can."""
    last = np.zeros(capacity + 1, dtype=np.int64)
    last[0] = -1
    for total in range(int(sizes.min()), capacity + 1):
        fits = sizes[sizes <= total]
        usable = np.flatnonzero(last[total - fits])
        if len(usable):
            last[total] = fits[usable[-1]]
    return last


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> Packing:
    """Place ``counts[length]`` pieces of each length (1 to ``capacity``) into few sequences of ``capacity``."""
    places: list[tuple[int, int, int, int, int]] = []
    taken: dict[int, int] = defaultdict(int)
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of sequences (first, count)
    sequences = 0

    def put(length: int, count: int, sequence: int, used: int) -> None:
        places.append((length, taken[length], count, sequence, used))
        taken[length] += count

    # Linear grouping: equally many large pieces a group, each as long as its longest.
    large = sorted((n for n in counts if n * LARGE_FROM > capacity and counts[n]), reverse=True)
    per_group = max(1, -(-sum(counts[n] for n in large) // groups))
    queues: dict[int, deque] = {}
    size, room = 0, 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                room = per_group
                size = length
                queues.setdefault(size, deque())
            part = min(left, room)
            queues[size].append([length, part])
            left, room = left - part, room - part
    number = {s: sum(n for _, n in q) for s, q in queues.items()}

    # Configurations: the largest size left, filled up as far as the other sizes can.
    last = None
    while number:
        config = None
        while not config or any(s not in number for s in config):
            if config or last is None:  # a size that the fillings use has run out
                last = _fillings(np.array(sorted(number)), capacity)
            largest = max(number)
            config, rest = defaultdict(int, {largest: 1}), capacity - largest
            while not last[rest]:
                rest -= 1
            while rest > 0:
                config[int(last[rest])] += 1
                rest -= int(last[rest])
        times = min(number[s] // n for s, n in config.items())
        if not times:  # fewer are left than the configuration takes
            config = {s: min(n, number[s]) for s, n in config.items()}
            times = 1
        # The real lengths take the places of the rounded ones; runs of equal sequences stay together.
        slots = [s for s, n in sorted(config.items(), reverse=True) for _ in range(n)]
        taking = []
        for s in slots:
            need, segments = times, []
            while need:
                length, n = queues[s][0]
                part = min(n, need)
                segments.append((length, part))
                need -= part
                queues[s][0][1] -= part
                if not queues[s][0][1]:
                    queues[s].popleft()
            taking.append(segments)
        edges = sorted({0, *(int(e) for t in taking for e in np.cumsum([n for _, n in t]))})
        at = [0] * len(taking)
        ends = [t[0][1] for t in taking]
        for a, b in zip(edges, edges[1:]):
            used = 0
            for i, segments in enumerate(taking):
                if a >= ends[i]:
                    at[i] += 1
                    ends[i] += segments[at[i]][1]
                put(segments[at[i]][0], b - a, sequences + a, used)
                used += segments[at[i]][0]
            free[capacity - used].append((sequences + a, b - a))
        sequences += times
        for s, n in config.items():
            number[s] -= n * times
            if not number[s]:
                del number[s]

    # Best fit: small pieces, longest first, into the least room that takes them.
    rooms = sum(1 << r for r in free)
    for length in sorted((n for n in counts if n * LARGE_FROM <= capacity and counts[n]), reverse=True):
        left = counts[length]
        while left:
            fitting = rooms >> length
            if not fitting:
                new = -(-left // (capacity // length))
                free[capacity].append((sequences, new))
                rooms |= 1 << capacity
                sequences += new
                continue
            space = length + (fitting & -fitting).bit_length() - 1
            first, n = free[space].pop()
            part = min(n, left)
            put(length, part, first, capacity - space)
            if part < n:
                free[space].append((first + part, n - part))
            if not free[space]:
                rooms &= ~(1 << space)
            free[space - length].append((first, part))
            rooms |= 1 << (space - length)
            left -= part
    table = pd.DataFrame(places, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")
    return Packing(sequences, table.sort_values(["length", "first"], ignore_index=True))


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored rows of (doc_id, piece, start, length, ids_crc32).

    ``pieces`` is read three times, so it should be a stored table. Pieces of one
    length are numbered in parts dealt by a hash, so a length that most documents
    share is no single task's work.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, tokens).places
    begins = np.searchsorted(plan["length"], np.arange(tokens + 2))
    table = {c: plan[c].to_numpy() for c in ("first", "sequence", "offset")}

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    before = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("place", F.row_number().over(order)).join(before, ["length", "part"])
              .withColumn("place", F.col("place") + F.col("before") - 1).drop("part", "before"))

    def placed(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["place"].to_numpy()
            at = np.empty(len(batch), dtype=np.int64)
            for n in np.unique(length):
                here = length == n
                low, high = begins[n], begins[n + 1]
                at[here] = low + np.searchsorted(table["first"][low:high], rank[here], side="right") - 1
            yield batch.drop(columns="place").assign(sequence_id=table["sequence"][at] + rank - table["first"][at],
                                                     offset=table["offset"][at])

    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place")
            .mapInPandas(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence; tokenizes each text once.

    ``tokenizer_dir`` must be readable on every executor; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    pieces = tokenized_pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"], tokens)
    return pack_pieces(materialize(pieces, new_run_dir(documents.sparkSession, "packing")), tokens)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))
