"""Shared pieces: the word rule, the documents reader and bounded summaries built on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.session import ship_package
from tillsight.sources.tables import read_table

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_BLOCKS = 16


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone, so reruns and retries agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def vector_blocks(counts: np.ndarray) -> pd.DataFrame:
    """One task's count vector cut into blocks, one row each, for ``sum_vectors``."""
    return pd.DataFrame({"block": np.arange(_BLOCKS), "counts": [part.tobytes() for part in np.split(counts, _BLOCKS)]})


def sum_vectors(parts: DataFrame, width: int) -> np.ndarray:
    """Add up the uint32 count vectors that tasks emitted as blocks.

    ``width`` is fixed by the caller, so what reaches the driver has the same
    size for any input. Each block is summed as a stream, a row at a time.
    """
    size = width // _BLOCKS

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, raw in zip(batch["block"], batch["counts"]):
                total = sums.setdefault(int(block), np.zeros(size, np.uint64))
                total += np.frombuffer(raw, np.uint32)
        for block, total in sums.items():
            yield pd.DataFrame({"block": [block], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    total = np.zeros(width, np.uint32)
    rows = parts.repartition(_BLOCKS, "block").mapInPandas(add, "block int, counts binary").collect()
    for row in rows:
        total[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["counts"], np.uint32)
    return total


def map_texts(docs: DataFrame, columns: str, compute: Callable[[list[str | None]], Sequence[Sequence]], at_once: int = 512) -> DataFrame:
    """``doc_id`` plus columns that Python computes from the texts, a few hundred texts at a time.

    ``columns`` is their DDL; ``compute`` returns one sequence per column.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                made = compute(part.column(1).to_pylist())
                arrays = [part.column(0), *(pa.array(values, field.type) for values, field in zip(made, list(arrow)[1:]))]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
