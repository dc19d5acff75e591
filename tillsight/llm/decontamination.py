"""Find documents that hold benchmark questions, even with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of template words are joined by hash between benchmark
and documents. A joined run counts only if its slots are consistent, that is,
if each value of the question always stands for one value in the document.
Windows copied word for word count in any run. A question shorter than a window
is one window of its own length and counts only word for word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.llm.common import read_documents
from tillsight.llm.hashing import PUNCTUATION, Sieve, Words, hash_words, mix, windows
from tillsight.session import ship_package, write_table
from tillsight.sources.tables import read_table

#: Words in a template window.
WINDOW = 8
#: Share of a question's windows that a document must hold.
MIN_SHARE = 0.5
#: Units that become a placeholder behind a number.
UNITS = "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds lb ml l liter liters litre litres " \
        "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years " \
        "dollar dollars cent cents euro euros percent degrees mph kmh watt watts volt volts"

_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))


def whole_numbers(words: Words) -> Words:
    """The words with numbers such as ``3.50``, ``1,200`` or ``31.12.1999``, which punctuation had parted, put together again."""
    if not len(words.starts):
        return words
    first = words.data[words.starts]
    number = (first >= 48) & (first <= 57)
    sign = np.isin(words.data[words.ends[:-1]], list(b".,'")) & (words.starts[1:] == words.ends[:-1] + 1)
    begins = ~np.concatenate([[False], number[1:] & number[:-1] & sign])
    heads = np.flatnonzero(begins)
    place = np.arange(len(begins)) - heads[np.cumsum(begins) - 1]
    hashes = np.add.reduceat(np.where(place == 0, words.hashes, mix(words.hashes + place.astype(np.uint64))), heads)
    bounds = np.concatenate([[0], np.cumsum(begins)])[words.bounds]
    return Words(words.data, hashes, words.starts[heads], words.ends[np.append(heads[1:], len(begins)) - 1], bounds)


def template(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Template hashes of the words, and which of them are slots.

    A number begins with a digit. A name is capitalised, not in capitals
    throughout, and not at the start of a sentence. A unit follows a number.
    """
    data, starts = words.data, words.starts
    if not len(starts):
        return words.hashes, np.zeros(0, bool)
    first = data[starts]
    number = (first >= 48) & (first <= 57)
    second = data[np.minimum(starts + 1, len(data) - 1)]
    gap = data[np.maximum(starts - 1, 0)], data[np.maximum(starts - 2, 0)]
    sentence_start = (starts < 2) | np.isin(gap[0], [10, 13]) | np.isin(gap[1], [10, 13, *b".!?"])
    name = (first >= 65) & (first <= 90) & ((second < 65) | (second > 90)) & ~sentence_start
    unit = np.isin(words.hashes, _UNIT_HASHES) & np.concatenate([[False], number[:-1]])
    hashes = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], words.hashes)
    return hashes, number | name | unit


_UNIT_HASHES = hash_words(UNITS.split()).hashes


def template_windows(texts: DataFrame, key: str, sieve: Sieve | None = None, lengths: Sequence[int] = range(1, WINDOW + 1)) -> DataFrame:
    """``key, at, length, window, slots`` of every template window, or of those of the given lengths that pass the sieve.

    ``slots`` holds the hashed values behind the window's placeholders. Without
    a sieve, a text shorter than a window has one window of its whole length.
    """
    ship_package(texts.sparkSession)
    schema = T.StructType([texts.schema[key], *T.StructType.fromDDL("at int, length int, window long, slots array<long>").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                words = whole_numbers(hash_words(part.column(1).to_pylist(), PUNCTUATION, western=True))
                hashes, is_slot = template(words)
                text, sizes, values = words.text_of_word(), np.diff(words.bounds), words.hashes.view(np.int64)
                for length in lengths:
                    # Few words tell little, so short texts are compared word for word.
                    found = windows(hashes if length == WINDOW else words.hashes, length)
                    keep = text[: len(found)] == text[length - 1 :] if len(found) else np.zeros(0, bool)
                    if sieve is not None:
                        keep &= sieve.passes(found)
                    elif length < WINDOW:
                        keep &= sizes[text[: len(found)]] == length
                    at = np.flatnonzero(keep)
                    slots = [values[i : i + length][is_slot[i : i + length] & (length == WINDOW)] for i in at]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text[at])), pa.array(at - words.bounds[text[at]], pa.int32()), pa.array(np.full(len(at), length), pa.int32()),
                         pa.array(found[at].view(np.int64)), pa.array(slots, pa.list_(pa.int64()))], schema=arrow)

    return texts.select(key, "text").mapInArrow(run, schema)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, n_windows, share`` for each document that holds a benchmark item.

    ``share`` is the part of the item's windows found in consistent runs or word for word.
    Null texts hold nothing. Rows with equal ids are judged as one text.
    """
    items = write_table(template_windows(benchmark, "item_id"), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("item_windows"))
    sieve = Sieve.of(items.select("window"))
    lengths = [row.length for row in items.select("length").distinct().collect()]
    found = template_windows(docs, "doc_id", sieve, lengths).withColumnRenamed("at", "doc_at").withColumnRenamed("slots", "doc_slots")
    # A run keeps its distance between document and item; one edit within a passage starts another run.
    runs = (
        found.join(items, ["window", "length"])
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("offset"))
        .agg(F.collect_set("at").alias("places"),
             F.collect_set(F.when(F.col("slots") == F.col("doc_slots"), F.col("at"))).alias("copied"),
             F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("asked"), F.col("doc_slots").alias("given"))))).alias("pairs"))
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["asked"])))
    return (
        runs.withColumn("places", F.when(consistent, F.col("places")).otherwise(F.col("copied"))).filter(F.size("places") > 0).groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_windows"))
        .join(sizes, "item_id").withColumn("share", F.col("n_windows") / F.col("item_windows"))
        .filter(F.col("share") >= min_share).select("doc_id", "item_id", "n_windows", "share")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
