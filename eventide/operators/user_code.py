"""Hooks for user code per key and window.

* ``window_apply`` hands user code the key, the window bounds and all rows
  of the window as a pandas frame, and it may emit any rows.
  The whole window is materialised, as it must be for such a function.
* ``window_aggregate`` runs a user's mergeable aggregate (create, add,
  merge, result).  Partial accumulators are built inside each input task
  (``mapInPandas``), so only one small accumulator per task, key and window
  is shuffled, then merged per group (``applyInPandas``): a hot key costs no
  more than a cold one.
"""

from __future__ import annotations

import pickle
from typing import Any, Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegralType, StructField, StructType

from eventide.functions.timecols import bucket_start
from eventide.session import shuffle_partitions


def with_window(df: DataFrame, time_col: str, size_us: int) -> DataFrame:
    start = bucket_start(time_col, size_us)
    return (df.withColumn("window_start", start)
            .withColumn("window_end", F.timestamp_micros(F.unix_micros(start) + F.lit(size_us))))


def _slices(starts: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    return zip(starts.tolist(), [*starts[1:].tolist(), n])


def _part(rows: pd.DataFrame, begin: int, end: int) -> pd.DataFrame:
    part = rows.iloc[begin:end]
    part.index = pd.RangeIndex(end - begin)
    return part


def _frame(made: list[dict], names: Sequence[str]) -> pd.DataFrame:
    """Row dicts as a frame in which whole numbers beside a null stay exact."""
    rows = pd.DataFrame(made, columns=names, dtype=object)
    typed = rows.infer_objects()
    exact = [c for c in names if typed[c].dtype.kind == "f" and not any(isinstance(v, float) for v in rows[c])]
    return typed.assign(**{c: rows[c] for c in exact})


def grouped_map(df: DataFrame, group: Sequence[str], fn: Callable[[tuple, pd.DataFrame], Any],
                schema: str | StructType, hide: Sequence[str] = ()) -> DataFrame:
    """Call ``fn(key, rows)`` once per group with all of the group's rows.

    ``fn`` returns a pandas frame, a list of row dicts or None.  Columns in
    ``hide`` are left out of the rows handed to it.

    Groups lie behind one another in their partition and are cut from whole
    Arrow batches, as a batch of its own costs far more than a small group.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names, shown, group = schema.fieldNames(), [c for c in df.columns if c not in hide], list(group)
    # pandas turns whole numbers beside a null into floats; one group's nulls must not change another's numbers.
    filled = {f.name: F.lit(0 if isinstance(f.dataType, IntegralType) else False).cast(f.dataType) for f in df.schema
              if f.nullable and isinstance(f.dataType, (IntegralType, BooleanType))}
    fillable, whole = list(filled), {c for c in filled if isinstance(df.schema[c].dataType, IntegralType)}

    def restore(rows: pd.DataFrame, gone: dict[str, np.ndarray]) -> pd.DataFrame:
        lost = {c: g for c, g in gone.items() if g.any()}
        return rows.assign(**{c: rows[c].astype(float if c in whole else object).mask(g, np.nan if c in whole else None)
                              for c, g in lost.items()}) if lost else rows

    def call(key: tuple, parts: list) -> Any:
        rows, gone = parts[0]
        if len(parts) > 1:
            rows = pd.concat([p for p, _ in parts], ignore_index=True)
            gone = {c: np.concatenate([g.get(c, np.zeros(len(p), bool)) for p, g in parts]) for c in {c for _, g in parts for c in g}}
        return fn(key, restore(rows, gone) if gone else rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, made = None, [], []

        def finished() -> Iterator[pd.DataFrame]:
            out = call(key, parts)
            if isinstance(out, pd.DataFrame):
                yield out
            else:
                made.extend(out or [])

        for batch in batches:
            starts = np.flatnonzero(batch["first of group"].to_numpy())
            gone = {c: g for c in fillable if (g := batch[f"no {c}"].to_numpy()).any()}
            rows = batch[shown]
            keys = [[None if c in gone and gone[c][i] else v for i, v in zip(starts, batch[c].iloc[starts])] for c in group]
            if not len(starts) or starts[0]:  # the last group goes on
                end = int(starts[0]) if len(starts) else len(batch)
                parts.append((_part(rows, 0, end), {c: g[:end] for c, g in gone.items()}))
            for (begin, end), next_key in zip(_slices(starts, len(batch)), zip(*keys)):
                if parts:
                    yield from finished()
                key, parts = next_key, [(_part(rows, begin, end), {c: g[begin:end] for c, g in gone.items()})]
            if made:
                yield _frame(made, names)
                made.clear()
        if parts:
            yield from finished()
        if made:
            yield _frame(made, names)

    # User code is slow for its bytes, so its partitions are not merged by size.
    spread = df.repartition(shuffle_partitions(df.sparkSession), *group)
    first = F.row_number().over(Window.partitionBy(*group).orderBy(F.lit(0))) == 1
    return (spread.withColumn("first of group", first)
            .select("first of group", *(F.coalesce(c, filled[c]).alias(c) if c in filled else c for c in df.columns),
                    *(F.col(c).isNull().alias(f"no {c}") for c in filled))
            .mapInPandas(run, schema))


def window_apply(df: DataFrame, keys: Sequence[str], time_col: str, size_us: int,
                 fn: Callable[[tuple, Any, Any, pd.DataFrame], Any],
                 schema: str | StructType) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and window."""
    keys = list(keys)
    staged = with_window(df, time_col, size_us)

    def run(key, rows: pd.DataFrame):
        *k, start, end = key
        return fn(tuple(k), start, end, rows)

    return grouped_map(staged, keys + ["window_start", "window_end"], run, schema,
                       hide=["window_start", "window_end"])


class MergeableAggregate:
    """A user aggregate: ``create() -> acc``, ``add(acc, rows) -> acc`` for a
    pandas frame of rows, ``merge(a, b) -> acc`` and ``result(acc) -> dict``
    of output columns.  Accumulators must be picklable."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, rows: pd.DataFrame):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> dict:
        raise NotImplementedError


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size_us: int,
                     agg: MergeableAggregate, result_schema: str) -> DataFrame:
    """Run ``agg`` per key and window; output: keys, window_start, window_end,
    then the columns of ``result_schema`` (a DDL string)."""
    keys = list(keys)
    staged = with_window(df, time_col, size_us)
    group = keys + ["window_start", "window_end"]
    partial_schema = StructType([staged.schema[c] for c in group] + [StructField("acc", BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            number = pdf.groupby(group, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(number, kind="stable")
            pdf, starts = pdf.iloc[order], np.flatnonzero(np.diff(number[order], prepend=-1))
            for k, (begin, end) in zip(zip(*(pdf[c].iloc[starts] for c in group)), _slices(starts, len(pdf))):
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, pdf.iloc[begin:end])
        if accs:
            out = pd.DataFrame([list(k) + [pickle.dumps(a)] for k, a in accs.items()],
                               columns=group + ["acc"])
            yield out

    def finish(key, pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["acc"]:
            a = pickle.loads(blob)
            acc = a if acc is None else agg.merge(acc, a)
        row = dict(zip(group, key))
        row.update(agg.result(acc))
        return [row]

    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in partial_schema.fields[:-1]) + ", " + result_schema
    return grouped_map(staged.mapInPandas(partials, partial_schema), group, finish, out_schema)
