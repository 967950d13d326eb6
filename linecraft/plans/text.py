"""Free-text jobs over whole files: lines, byte offsets, tokens and word counts.

Input is a table of whole files ``(path, body)``. Tokens are maximal runs of
characters other than space, tab, line feed, carriage return and form feed;
case and punctuation are kept. Lines end at CRLF, LF or a lone CR.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.operators.groups import distinct_count_by, group_leaders, top_by_count
from linecraft.operators.text import explode_tokens, word_count as count_words
from linecraft.sources.lines import lines_of, lines_with_offsets as offsets_of, read_text_files
from linecraft.sources.sinks import ingest_once, write_key_value
from linecraft.sources.workspace import materialize, new_run_dir, work_root

_TOKENS_SQL = "list_filter(regexp_split_to_array(body, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')"


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``text_files`` table of whole files stored under ``data_dir``."""
    return read_text_files(spark, f"{data_dir}/text_files.parquet")


def landing_target(spark: SparkSession, source: str) -> str:
    """A stable landing folder for one source path, under the work root."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/landing/text_files-{digest}"


# --- words --------------------------------------------------------------------

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_files) GROUP BY word
"""


def write_word_count(counts: DataFrame, path: str) -> str:
    """Write ``word<TAB>count`` lines sorted by word into a new folder (fails if it exists)."""
    return write_key_value(counts.orderBy("word"), "word", "count", path)


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of each token over all files, also written as sorted text lines."""
    out = out or new_run_dir(spark, "word_count")
    counts = materialize(count_words(text_files(spark, data_dir), "body"), f"{out}/_result")
    write_word_count(counts, f"{out}/lines")
    return counts


def ingest_text_files_once(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land the text corpus at ``target`` unless something is already there; return the target."""
    source = f"{data_dir}/text_files.parquet"
    target = target or landing_target(spark, source)
    return ingest_once(read_text_files(spark, source), target)


def ingest_and_word_count(spark: SparkSession, data_dir: str, target: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Land the input once, then count words on the landed copy and write the lines.

    A second run finds the landing done and counts the same data again, so
    both runs return the same counts.
    """
    landed = ingest_text_files_once(spark, data_dir, target)
    out = out or new_run_dir(spark, "ingest_and_word_count")
    counts = materialize(count_words(landed, "body"), f"{out}/_result")
    write_word_count(counts, f"{out}/lines")
    return counts


TEXT_TOKENS_SQL = f"SELECT path, unnest({_TOKENS_SQL}) AS token FROM text_files"


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``(path, token)``."""
    return explode_tokens(text_files(spark, data_dir), "body", keep=["path"])


WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest({_TOKENS_SQL}) AS word FROM text_files) GROUP BY path, word
"""


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies per file: ``(path, word, count)``."""
    return count_words(text_files(spark, data_dir), "body", keys=["path"])


TOP_WORDS_PER_FILE_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL})
SELECT c.path, c.word, c.count FROM c
JOIN (SELECT path, max(count) AS count FROM c GROUP BY path) m ON c.path = m.path AND c.count = m.count
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent token or tokens of each file, ties kept."""
    counts = word_count_by_file(spark, data_dir)
    return group_leaders(counts, ["path"], "count").select("path", "word", "count")


DISTINCTIVE_WORDS_PER_FILE_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
w AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, count, files, round(count * ln((SELECT count(DISTINCT path) FROM c) / files), 6) AS score
      FROM c JOIN w USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS place, word, count, files, score
FROM s WHERE score > 0 QUALIFY place <= 10
"""


def distinctive_words(counts: DataFrame, most: int = 10) -> DataFrame:
    """(path, place, word, count, files, score) of the words that set each file apart, from counts by path and word.

    A word scores its count times the log of how rare it is among the files, rounded to six decimals. Ties go to the
    smaller word; words that every file has score nothing and are left out.
    """
    files = counts.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("files")).where(F.col("files") < files)
    score = F.round(F.col("count") * F.log(F.lit(files) / F.col("files")), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where("score > 0")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .select("path", "place", "word", "count", "files", "score"))


def distinctive_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of each text file that are frequent there and rare in the others."""
    return distinctive_words(materialize(word_count_by_file(spark, data_dir), new_run_dir(spark, "distinctive_words")))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens over all files with their counts.

    Counts are exact (well inside any stated error bound): partial counting
    keeps the shuffle to one row per distinct token per task, and the top
    ``k`` are taken with a bounded heap.
    """
    tokens = explode_tokens(text_files(spark, data_dir), "body", alias="word")
    return top_by_count(tokens, "word", k)


def approx_distinct_words(spark: SparkSession, data_dir: str, relative_error: float | None = None) -> DataFrame:
    """Number of distinct tokens over all files and the exact token total.

    Exact unless ``relative_error`` asks for a HyperLogLog++ sketch.
    """
    tokens = explode_tokens(text_files(spark, data_dir), "body", alias="word")
    counted = distinct_count_by(tokens, [], "word", "distinct_words", relative_error)
    return counted.withColumnRenamed("rows", "tokens")


# --- lines ---------------------------------------------------------------------

_LINES_SQL = """
CASE WHEN body = '' THEN []::VARCHAR[]
     WHEN regexp_matches(body, '[\\r\\n]$')
       THEN regexp_split_to_array(body, '\\r\\n|\\n|\\r')[1:len(regexp_split_to_array(body, '\\r\\n|\\n|\\r')) - 1]
     ELSE regexp_split_to_array(body, '\\r\\n|\\n|\\r') END
"""

TEXT_LINES_SQL = f"SELECT path, unnest({_LINES_SQL}) AS line FROM text_files"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every file: ``(path, line)``, empty lines included."""
    return lines_of(text_files(spark, data_dir))


LINES_WITH_OFFSETS_SQL = f"""
WITH l AS (
  SELECT path, unnest({_LINES_SQL}) AS line,
         unnest(generate_series(1, len({_LINES_SQL}))) AS pos,
         unnest(list_transform(
           regexp_extract_all(body, '[^\\r\\n]*(\\r\\n|\\n|\\r)|[^\\r\\n]+$'), lambda p: strlen(p))) AS bytes
  FROM text_files)
SELECT path,
       coalesce(sum(bytes) OVER (PARTITION BY path ORDER BY pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS offset,
       line
FROM l
"""


def lines_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the UTF-8 byte offset at which it starts in its file."""
    return offsets_of(text_files(spark, data_dir))


INGEST_TEXT_FILES_ONCE_SQL = "SELECT path, body FROM text_files"
