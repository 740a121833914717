"""Jobs over free text lines and the word blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import text as ops
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table, table_files
from eventide.streaming import text as streams


def _lines(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def _stream(spark, base_dir, name) -> DataFrame:
    return stream_table(spark, table_files(base_dir, name), name)


def tokenize_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tokenize(_lines(spark, base_dir))


def windowed_word_count(spark, base_dir):
    """Count words as lines come in; return the table of counts."""
    out = work_dir(spark, "word-counts")
    streams.run_word_counts(_stream(spark, base_dir, "text_lines"), f"{out}/counts", f"{out}/progress")
    return streams.read_word_counts(spark, f"{out}/counts")


def control_stream_blocklist(spark, base_dir):
    """Load the blocklist from its stream, then filter the stream of lines by it;
    return the table of surviving tokens."""
    out = work_dir(spark, "allowed-tokens")
    streams.run_blocklist_load(_stream(spark, base_dir, "blocked_words"), f"{out}/blocklist", f"{out}/control-progress")
    streams.run_token_filter(_stream(spark, base_dir, "text_lines"), f"{out}/blocklist", f"{out}/tokens", f"{out}/progress")
    return spark.read.parquet(f"{out}/tokens").drop("batch")


_TOKENS = """WITH
l AS (SELECT line_id, ingest_ts, rtrim(line, ' ') AS t FROM text_lines
      WHERE line IS NOT NULL AND rtrim(line, ' ') <> ''),
tok AS (SELECT line_id, ingest_ts, CAST(generate_subscripts(string_split(t, ' '), 1) - 1 AS INT)
               AS position, unnest(string_split(t, ' ')) AS token FROM l)"""

TOKENIZE_POSITIONS_SQL = _TOKENS + " SELECT line_id, position, token FROM tok"

WINDOWED_WORD_COUNT_SQL = _TOKENS + """
SELECT CAST(make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000) AS TIMESTAMPTZ) AS window_start,
       CAST(make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000) AS TIMESTAMPTZ) + INTERVAL 5 SECOND AS window_end,
       token, count(*) AS count, sum(position) AS position_sum FROM tok GROUP BY 1, 2, 3"""

CONTROL_STREAM_BLOCKLIST_SQL = _TOKENS + """,
b AS (SELECT word, min(blocked_at) AS blocked_at FROM blocked_words GROUP BY word)
SELECT line_id, position, token FROM tok LEFT JOIN b ON b.word = tok.token
WHERE b.blocked_at IS NULL OR tok.ingest_ts < b.blocked_at"""
