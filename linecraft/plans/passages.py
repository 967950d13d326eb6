"""Where words stand in text files, and which words stand together more often than by chance.

Words are the tokens of ``linecraft.plans.text``: punctuation belongs to them and case is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import TOKEN_SEPARATORS, tokens
from linecraft.plans.text import text_files
from linecraft.sources.lines import read_lines_with_offsets
from linecraft.sources.workspace import materialize, new_run_dir

# --- word positions ------------------------------------------------------------

WORD_POSITION_INDEX_SQL = """
WITH p AS (SELECT path, regexp_extract_all(body, '[ \\t\\n\\r\\f]*[^ \\t\\n\\r\\f]+') AS p FROM text_files),
u AS (SELECT path, unnest(p) AS piece, unnest(range(0, len(p))) AS i FROM p),
w AS (SELECT path, i, piece, regexp_replace(piece, '^[ \\t\\n\\r\\f]+', '') AS word FROM u),
o AS (SELECT path, word, CAST(sum(strlen(piece)) OVER (PARTITION BY path ORDER BY i) - strlen(word) AS BIGINT) AS o FROM w)
SELECT word, path, list(o ORDER BY o) AS offsets FROM o GROUP BY word, path
"""

_WORD = re.compile(f"[^{TOKEN_SEPARATORS}]+".encode())
_FOUND_AT_ONCE = 500_000  # words that a task gathers before it hands them on


def _words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text with their byte offsets, those of a word and file gathered where they are near."""
    found, n = defaultdict(list), 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for path, start, text in zip(batch["path"], batch["offset"], texts):
            path, start = path.as_py(), start.as_py()
            for word in _WORD.finditer(text.as_py() or b""):
                found[path, word.group()].append(start + word.start())
                n += 1
                if n == _FOUND_AT_ONCE:
                    yield _gathered(found)
                    found, n = defaultdict(list), 0
    yield _gathered(found)


def _gathered(found: dict[tuple[str, bytes], list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([word for _, word in found], pa.binary()).cast(pa.string()), pa.array([path for path, _ in found], pa.string()),
        pa.array(found.values(), pa.list_(pa.int64()))], ["word", "path", "offsets"])


def word_positions(texts: DataFrame) -> DataFrame:
    """(word, path, offsets) from (path, offset, text): the byte offsets of each word in each file, ascending.

    A file may come in any number of texts, each with the offset at which it starts. One row holds all
    offsets of a word in a file.
    """
    found = texts.select("path", "offset", "text").mapInArrow(_words_in, "word string, path string, offsets array<bigint>")
    return found.groupBy("word", "path").agg(F.array_sort(F.flatten(F.collect_list("offsets"))).alias("offsets"))


def word_position_index(spark: SparkSession, data_dir: str | None = None, paths: str | list[str] | None = None,
                        out: str | None = None) -> DataFrame:
    """Index the stored text files, or raw ones of any size under ``paths``, and write the index to the new folder ``out``."""
    if paths:
        texts = read_lines_with_offsets(spark, paths, after_mark=True).withColumnRenamed("line", "text")
    else:
        texts = text_files(spark, data_dir).select("path", F.lit(0).cast("bigint").alias("offset"), F.col("body").alias("text"))
    return materialize(word_positions(texts), out or new_run_dir(spark, "word_position_index"))


# --- common phrases ------------------------------------------------------------

COMMON_PHRASES_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(body, '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS t FROM text_files),
p AS (SELECT unnest(t) AS first_word, unnest(t[2:]) AS second_word FROM t),
w AS (SELECT first_word AS word, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT first_word, second_word, count(*) AS count FROM p WHERE second_word IS NOT NULL GROUP BY ALL HAVING count(*) >= 10)
SELECT first_word, second_word, count, count * (SELECT sum(n) FROM w)::DOUBLE / (a.n * b.n) AS lift
FROM c JOIN w a ON first_word = a.word JOIN w b ON second_word = b.word WHERE lift > 1
"""


def successive_words(texts: DataFrame, text: str) -> DataFrame:
    """(first_word, second_word, count): how often each word follows another; the last word of a text is followed by null."""
    words = texts.select(tokens(text).alias("words"))
    pairs = words.select(F.explode(F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))).alias("p"))
    return pairs.groupBy(F.col("p.words").alias("first_word"), F.col("p.next").alias("second_word")).agg(F.count("*").alias("count"))


def phrases_above_chance(pairs: DataFrame, least: int = 10) -> DataFrame:
    """(first_word, second_word, count, lift) of the pairs that occur ``least`` times and more often than chance explains.

    ``pairs`` come from ``successive_words`` and are read several times. Every word starts one of them, so they also say
    how often each word occurs. Whether the lift is above 1 is decided in whole numbers.
    """
    words = pairs.groupBy("first_word").agg(F.sum("count").alias("n"))
    every = pairs.agg(F.sum("count")).first()[0] or 0
    side = lambda name, n: words.select(F.col("first_word").alias(name), F.col("n").alias(n))
    common = pairs.where(F.col("second_word").isNotNull() & (F.col("count") >= least))
    met = common.join(side("first_word", "a"), "first_word").join(side("second_word", "b"), "second_word")
    whole = lambda column: column.cast("decimal(19,0)")
    above = whole(F.col("count")) * whole(F.lit(every)) > whole(F.col("a")) * whole(F.col("b"))
    lift = F.col("count").cast("double") * F.lit(float(every)) / (F.col("a").cast("double") * F.col("b"))
    return met.where(above).select("first_word", "second_word", "count", lift.alias("lift"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring words that may be fixed expressions."""
    return phrases_above_chance(materialize(successive_words(text_files(spark, data_dir), "body"), new_run_dir(spark, "common_phrases")))
