"""Byte-level BPE encoding and decoding with a given rank file.

The split pattern runs in Spark; the merging runs inside each task as a
recursive DuckDB query.  A batch's distinct words become rows of token
positions, the positions join the merge table, and every word contracts its
leftmost pair of minimum rank until no pair of it can merge.  Decoding looks
each token's piece up in the vocabulary and joins the pieces of a row.  A
process keeps the vocabulary and nothing of the texts it has met, so its memory
does not grow with them, and no data moves between tasks.

Token sequences are packed: one binary value per text with each id as a
little-endian unsigned 32-bit integer, the layout of token shards.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.session import prepare

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Inside DuckDB a token is one character, so a word is a short string and a
# contraction is a string replacement.  Token i is the character of code
# i + 256; codes of surrogates are skipped.
FIRST_CODE, SURROGATES, N_SURROGATES = 256, 0xD800, 0x800
CHARACTER = "chr(({0} + 256 + CASE WHEN {0} + 256 < 55296 THEN 0 ELSE 2048 END)::INTEGER)"

# Words per recursive query, and words or ids of the rows handled at once.
# They bound a task's memory.
WORDS_AT_ONCE, SIZE_AT_ONCE = 50_000, 1_000_000

MERGE_TABLE = f"""
CREATE TABLE merges AS
SELECT {CHARACTER.format("l.id")} || {CHARACTER.format("r.id")} AS pair,
       v.id AS merged, l.id * 65536 + r.id AS pair_no
FROM (SELECT id, piece, unnest(range(2, len(piece), 2)) AS cut FROM vocabulary) v
JOIN vocabulary l ON l.piece = left(v.piece, v.cut)
JOIN vocabulary r ON r.piece = substr(v.piece, v.cut + 1)
"""

# best: rank and place of the leftmost pair of minimum rank.  Where all pairs
# of that rank are the same two tokens, their repeats contract together, left
# to right, which gives the same tokens in fewer steps.
ENCODE_WORDS = f"""
WITH RECURSIVE step(word, tokens) AS (
  SELECT word, coalesce(whole, bytes) FROM words
  UNION ALL
  SELECT word, CASE WHEN low = high THEN replace(tokens, substr(tokens, place, 2), merged)
                    ELSE left(tokens, place - 1) || merged || substr(tokens, place + 2) END
  FROM (
    SELECT word, tokens, (best & 4294967295)::INTEGER AS place, low, high,
           {CHARACTER.format("(best >> 32)")} AS merged
    FROM (
      SELECT word, any_value(tokens) AS tokens, min((merged << 32) | i) AS best,
             min((merged << 32) | pair_no) & 4294967295 AS low,
             4294967295 - (min((merged << 32) | (4294967295 - pair_no)) & 4294967295) AS high
      FROM (SELECT word, tokens, unnest(range(1, length(tokens))) AS i FROM step) p
      JOIN merges ON pair = substr(tokens, i::INTEGER, 2)
      GROUP BY word)))
SELECT arg_min(tokens, length(tokens)) AS tokens FROM step GROUP BY word ORDER BY word
"""

@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    piece_of = {int(b): base64.b64decode(a) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return pa.array([piece_of.get(i, b"") for i in range(max(piece_of) + 1)], pa.binary())


@lru_cache(maxsize=2)
def _tables(ranks: bytes) -> tuple[duckdb.DuckDBPyConnection, np.ndarray]:
    """This process's vocabulary and merge tables; the token of each byte."""
    pieces, ids = zip(*((base64.b64decode(a), int(b))
                        for a, b in (line.split() for line in ranks.splitlines() if line)))
    if max(ids) >= 65536:
        raise ValueError("rank files of up to 65,536 tokens are supported")
    con = duckdb.connect(config={"threads": 1})
    con.register("given", pa.table({"piece": [p.hex() for p in pieces],
                                    "id": pa.array(ids, pa.int64())}))
    con.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
    con.execute(MERGE_TABLE)
    of_byte = np.zeros(256, np.uint32)
    for p, i in zip(pieces, ids):
        if len(p) == 1:
            of_byte[p[0]] = i
    return con, of_byte


def _codes(ids: np.ndarray) -> np.ndarray:
    codes = ids.astype(np.uint32) + FIRST_CODE
    return codes + np.where(codes < SURROGATES, 0, N_SURROGATES).astype(np.uint32)


def _texts_of_bytes(words: pa.Array, of_byte: np.ndarray) -> list[str]:
    """Each word as a string with one token character per byte."""
    data = b"".join(values := words.cast(pa.binary()).to_pylist())
    text = _codes(of_byte[np.frombuffer(data, np.uint8)]).astype("<u4").tobytes().decode("utf-32-le")
    ends = np.cumsum([len(v) for v in values]).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _encode_words(words: pa.Array, ranks: bytes) -> pa.ListArray:
    """The token ids of each distinct word."""
    con, of_byte = _tables(ranks)
    parts = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = words.slice(at, WORDS_AT_ONCE)
        con.register("given_words", pa.table({
            "word": pa.array(range(len(some)), pa.int32()),
            "piece": some.cast(pa.binary()), "bytes": _texts_of_bytes(some, of_byte)}))
        con.execute(f"""CREATE OR REPLACE TEMP TABLE words AS
            SELECT word, bytes, {CHARACTER.format("id")} AS whole
            FROM given_words LEFT JOIN vocabulary v ON v.piece = lower(hex(given_words.piece))""")
        parts += con.sql(ENCODE_WORDS).to_arrow_table()["tokens"].to_pylist()
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    ids = codes - FIRST_CODE - np.where(codes < SURROGATES, 0, N_SURROGATES).astype(np.uint32)
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.uint32()))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values over one buffer of 32-bit ids; ends: in ids, from 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64) * 4), pa.py_buffer(values.astype("<u4"))])


def _encode_pieces(pieces: pa.Array, ranks: bytes) -> pa.Array:
    """Packed ids of each row of a list<string> column without nulls."""
    rows = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    coded = pieces.flatten().dictionary_encode()
    taken = _encode_words(coded.dictionary, ranks).take(coded.indices)
    ends = taken.offsets.to_numpy()[rows.astype(np.int64)] if len(taken) else rows
    return _packed(taken.flatten().to_numpy(), ends - ends[0])


def _decode_packed(packed: pa.Array, ranks: bytes) -> pa.Array:
    """The bytes of each row of packed ids; a null row has none."""
    vocabulary = _vocabulary(ranks)
    values = packed.fill_null(b"").to_pylist()
    ids = np.frombuffer(b"".join(values), "<u4")
    if len(ids) and ids.max() >= len(vocabulary):
        raise ValueError(f"no token has the id {ids.max()}")
    rows = np.cumsum([0, *(len(v) // 4 for v in values)])
    pieces = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), vocabulary.take(pa.array(ids)))
    return pc.binary_join(pieces, b"")


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that are large together; a larger row is alone."""
    values = batch.column(column)
    length = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.divide(pc.binary_length(values), 4)
    ends, first = np.cumsum(length.fill_null(0).to_numpy(zero_copy_only=False)), 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SIZE_AT_ONCE, "right")))
        yield batch.slice(first, last - first)
        first = last


def _append(df: DataFrame, column: str, source: str, function, drop: bool) -> DataFrame:
    """df with ``function`` of the column ``source`` as binary ``column``."""
    prepare(df.sparkSession)
    kept = [c for c in df.columns if c != column and not (drop and c == source)]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(column, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, source):
                made = function(part.column(source)).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), made],
                                                 names=[*kept, column])
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks_path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the packed token ids of each whole text.

    A null text counts as an empty one and gives no tokens (an empty binary
    value).  Strings of special tokens are ordinary text.  All other columns
    stay; one that has the name of the new column is replaced.  Repeated rows
    stay as they are.
    """
    ranks, pieces = read_ranks(ranks_path), "pieces of " + tokens
    split = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))
    return _append(docs.withColumn(pieces, split), tokens, pieces,
                   lambda column: _encode_pieces(column, ranks), drop=True)


def decode(packed: DataFrame, ranks_path: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``packed`` with the bytes that each row's packed token ids stand for.

    A null or empty value gives no bytes; an id outside the vocabulary is an
    error.  All other columns stay; one that has the new name is replaced.
    """
    ranks = read_ranks(ranks_path)
    return _append(packed, decoded, tokens, lambda column: _decode_packed(column, ranks), drop=False)
