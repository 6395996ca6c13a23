"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigil.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/vigil-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet, so a lost executor or a second reader costs no recomputation."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys as one table each; the input is sorted by them."""
    held: list[pa.Table] = []
    held_key = None
    for batch in batches:
        table = pa.table(batch)
        values = list(zip(*(table[k].to_pylist() for k in keys)))
        at = 0
        for i in range(len(values)):
            if held_key is not None and values[i] != held_key:
                if i > at:
                    held.append(table.slice(at, i - at))
                yield pa.concat_tables(held)
                held, at = [], i
            held_key = values[i]
        if at < len(values):
            held.append(table.slice(at))
    if held:
        yield pa.concat_tables(held)


