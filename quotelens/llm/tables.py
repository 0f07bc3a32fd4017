"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.session import new_work_dir
from quotelens.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once under the shared folder and read it back.

    Later steps then read stored columns instead of repeating the work, and a
    lost executor costs a re-read only.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def met_in_blocks(members: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the rows of each group so that any two meet in one place, of about two blocks at most.

    Rows are split into blocks by a hash of ``key``; each pair of blocks has a ``place``. Adds that,
    the row's ``own`` block and the place's blocks ``low`` and ``high``. Groups of one row go.
    """
    sizes = members.groupBy(group).count().filter("count > 1").select(group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = members.join(store(sizes, "group-sizes"), group).withColumn("own", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return dealt.withColumn("place", F.xxhash64(group, "low", "high")).drop("other", "blocks")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by ``key`` as tables of whole groups, with each group's bounds.

    A group that runs over the end of a batch is carried to the next one, so at
    most one batch and one group are held at a time.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield _bounded(rest, key)
            rest = []
        if len(starts):
            last = int(starts[-1])
            yield _bounded([*rest, batch.slice(0, last)], key)
            rest = [batch.slice(last)]
        else:
            rest.append(batch)
    if rest:
        yield _bounded(rest, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def vectors_of(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A matrix from a column of equally long lists without nulls."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = array.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(array), -1)
