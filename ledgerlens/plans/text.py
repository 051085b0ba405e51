"""Word and token counts over received text lines.

Two tokenizers are used (see ``ledgerlens.functions.text``): lower-case ASCII
word runs for word counts, and single-whitespace splitting (case, punctuation
and inner empty tokens kept) for the windowed counts of arriving lines.
Identical lines each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import words, ws_tokens
from ledgerlens.operators.ordered import Prefix, range_bucket, running
from ledgerlens.operators.windows import window_measures
from ledgerlens.sources.tables import read_table

# Lines per bucket of the running word count: a hot word is scanned in
# pieces of this many lines.
LINE_BUCKET = 1 << 12


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """line_no, pos, word for every lower-case ASCII word run."""
    return lines.select(
        "line_no", F.posexplode(words(F.col("line"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def token_occurrences(lines: DataFrame, *keep: str) -> DataFrame:
    """line_no, pos, token (plus ``keep`` columns) for whitespace tokens."""
    return lines.select(
        "line_no", *keep, F.posexplode(ws_tokens(F.col("line"))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence: line_no, pos, word."""
    return word_occurrences(_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-case ASCII word over all lines."""
    w = _lines(spark, root).select(F.explode(words(F.col("line"))).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per whitespace-split token: line_no, pos, token."""
    return token_occurrences(_lines(spark, root))


def whitespace_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each whitespace-split token, case and punctuation kept."""
    t = _lines(spark, root).select(F.explode(ws_tokens(F.col("line"))).alias("word"))
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """For each word occurrence, occurrences of that word so far."""
    occ = word_occurrences(_lines(spark, root))
    out = running(
        occ, ["word"], ["line_no", "pos"], range_bucket(F.col("line_no"), LINE_BUCKET),
        [Prefix("count", "count", F.lit(1))],
    )
    return out.select("line_no", "pos", "word", F.col("count").cast("bigint").alias("count"))


def windowed_token_counts(lines: DataFrame, size: str, slide: str | None) -> DataFrame:
    """Whitespace-token counts per window of ``received_at``."""
    toks = lines.select(
        "received_at", F.explode(ws_tokens(F.col("line"))).alias("word")
    )
    return window_measures(
        toks, "received_at", size, slide, ["word"], {"count": ("count", None)}
    ).select("window_start", "window_end", "word", "count")


def sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-token counts in 5 s windows starting every second."""
    return windowed_token_counts(_lines(spark, root), "5 seconds", "1 second")


def tumbling_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-token counts in non-overlapping 5 s windows."""
    return windowed_token_counts(_lines(spark, root), "5 seconds", None)


WINDOW_SECONDS = 5


def window_corrections(lines: DataFrame) -> DataFrame:
    """Counts per sliding window and word, apart for lines before and after the window closed.

    ``lines`` has received_at, line and ``newest``, the latest arrival time up to
    the line. A window closes at the first line received at or after its end. Words
    are first counted per second, and by how many of that second's windows were
    closed already.
    """
    second = F.floor(F.unix_micros("received_at") / 1_000_000).cast("bigint")
    behind = F.floor(F.unix_micros("newest") / 1_000_000).cast("bigint") - second
    counts = lines.select(
        second.alias("second"), F.least(behind, F.lit(WINDOW_SECONDS)).alias("closed"), F.explode(ws_tokens(F.col("line"))).alias("word")
    ).groupBy("second", "closed", "word").agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.sequence(F.col("second") - (WINDOW_SECONDS - 1), F.col("second"))).alias("start")
    # The windows of a second end one to five seconds later; the earliest close first.
    is_late = F.col("start") + WINDOW_SECONDS <= F.col("second") + F.col("closed")
    spread = counts.select("second", "closed", "word", "n", each)
    start = F.col("start") * 1_000_000
    return spread.groupBy("start", "word").agg(
        F.sum(F.when(~is_late, F.col("n")).otherwise(0)).alias("published_count"),
        F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("late_count"),
    ).select(
        F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + WINDOW_SECONDS * 1_000_000).alias("window_end"),
        "word", "published_count", "late_count",
    )


def sliding_word_count_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Sliding word counts as published when each window closed, and what later lines add."""
    newest = Prefix("newest", "max", F.col("received_at"))
    lines = running(_lines(spark, root), [], ["line_no"], range_bucket(F.col("line_no"), LINE_BUCKET), [newest])
    return window_corrections(lines)


def lines_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write every line as LF-terminated UTF-8 text, then read it back as a stream.

    The text files go to a new folder under the shared work root; the lines
    read back by a file stream (LF as the only separator, so a trailing CR
    survives) land in a Parquet table, which is returned.
    """
    from ledgerlens.session import work_dir
    from ledgerlens.streaming import jobs, sinks

    work = work_dir(spark, "lines-roundtrip")
    jobs.write_lines(_lines(spark, root), "line", f"{work}/text")
    stream = jobs.read_lines_stream(spark, f"{work}/text")
    sinks.run(sinks.start(stream, f"{work}/checkpoint", path=f"{work}/lines"))
    return spark.read.parquet(f"{work}/lines")


# Reference SQL (DuckDB dialect) over ``text_lines``. Backslashes inside the
# string literals reach the regex engine unchanged.

_WS = r"[ \t\n\x0B\f\r]"
_WORDS = "regexp_extract_all(lower(line), '[a-z0-9_]+')"
_TOKENS = f"""CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, '{_WS}+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}') END"""

WORD_TOKENS_SQL = f"""
SELECT line_no, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS word
FROM (SELECT line_no, {_WORDS} AS w FROM text_lines)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word
"""

WHITESPACE_TOKENS_SQL = f"""
SELECT line_no, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token
FROM (SELECT line_no, {_TOKENS} AS t FROM text_lines)
"""

WHITESPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH o AS ({WORD_TOKENS_SQL})
SELECT line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_no, pos ROWS UNBOUNDED PRECEDING) AS count
FROM o
"""


def _window_sql(size_s: int, slide_s: int) -> str:
    return f"""
WITH t AS (SELECT received_at, unnest({_TOKENS}) AS word FROM text_lines),
d AS (
    SELECT word, ((epoch_us(received_at) // {slide_s * 1000000}) - k) * {slide_s * 1000000} AS start_us
    FROM t, range({size_s // slide_s}) r(k)
)
SELECT make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + {size_s * 1000000}) AS window_end,
       word, count(*)::BIGINT AS count
FROM d GROUP BY start_us, word
"""


SLIDING_WORD_COUNT_SQL = _window_sql(5, 1)
TUMBLING_WORD_COUNT_SQL = _window_sql(5, 5)

SLIDING_WORD_COUNT_CORRECTIONS_SQL = f"""
WITH l AS (
    SELECT *, max(received_at) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS newest FROM text_lines
), t AS (SELECT received_at, newest, unnest({_TOKENS}) AS word FROM l), d AS (
    SELECT word, epoch_us(newest) AS newest_us, ((epoch_us(received_at) // 1000000) - k) * 1000000 AS start_us
    FROM t, range({WINDOW_SECONDS}) r(k)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + {WINDOW_SECONDS} * 1000000) AS window_end, word,
       count(*) FILTER (newest_us < start_us + {WINDOW_SECONDS} * 1000000)::BIGINT AS published_count,
       count(*) FILTER (newest_us >= start_us + {WINDOW_SECONDS} * 1000000)::BIGINT AS late_count
FROM d GROUP BY start_us, word
"""
