"""Count the tokens of documents of any length with a byte-level BPE tokenizer.

Texts up to ``CHUNK`` characters are encoded whole. Longer ones are cut into
overlapping chunks that are encoded as rows of their own, so one huge document
spreads over the cluster. Neighbouring chunks are spliced inside their overlap
at a place where both begin a new word piece group: the tokenizer splits a text
from left to right, remembering nothing, and merges bytes within a group only,
so from such a place on both encodings agree. Where an overlap has no such
place (one word longer than the overlap), the document is encoded again with
wider overlaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.llm.common import map_texts, read_documents
from tillsight.session import ship_package, write_table

CHUNK = 32_768
OVERLAP = 512
#: Overlaps grow by this factor until every splice succeeds.
WIDEN = 16
#: Tokens that fit the context window a document is checked against.
CONTEXT = 1024


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, encoding on the calling thread only (each core has its own task)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def group_starts(encoding) -> list[tuple[int, int]]:
    """(character, tokens before it) where a group of word pieces begins."""
    words, offsets = encoding.word_ids, encoding.offsets
    return [(offsets[i][0], i) for i in range(len(words)) if i == 0 or words[i] != words[i - 1]]


def _cut(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks of each text, beside the other columns; neighbours share ``overlap`` characters.

    ``n_bytes`` leaves out what the next chunk repeats.
    """
    schema = T.StructType([*docs.drop("text").schema.fields, *T.StructType.fromDDL("chunk int, start long, n_bytes long, piece string").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(0)[row].as_py()
                kept = [column.slice(row, 1) for column in batch.columns[1:]]
                starts = range(0, max(len(text) - overlap, 1), chunk)
                for number, start in enumerate(starts):
                    own = text[start : start + chunk] if number < len(starts) - 1 else text[start:]
                    made = (number, start, len(own.encode()), text[start : start + chunk + overlap])
                    yield pa.RecordBatch.from_arrays(
                        kept + [pa.array([value], field.type) for value, field in zip(made, list(arrow)[-4:])], schema=arrow)

    return docs.select("text", *docs.drop("text").columns).mapInArrow(run, schema)


def _encode(chunks: DataFrame, tokenizer_path: str, chunk: int, overlap: int, margin: int) -> DataFrame:
    """Tokens of each chunk and the group starts within its two overlaps.

    ``margin`` keeps splices away from the chunk's ends, where a cut special token may be misread.
    """
    places_type = "array<struct<at:long,n:long>>"
    schema = T.StructType([*chunks.drop("piece").schema.fields, *T.StructType.fromDDL(f"n_tokens long, left {places_type}, right {places_type}").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for row in range(batch.num_rows):
                text, start = batch.column(0)[row].as_py(), batch.column("start")[row].as_py()
                encoding = tokenizer.encode(text, add_special_tokens=False)
                places = [(at, n) for at, n in group_starts(encoding) if margin <= at < len(text) - margin]
                made = (len(encoding.ids), [{"at": start + at, "n": n} for at, n in places if at < overlap],
                        [{"at": start + at, "n": n} for at, n in places if at >= chunk])
                yield pa.RecordBatch.from_arrays(
                    [column.slice(row, 1) for column in batch.columns[1:]]
                    + [pa.array([value], field.type) for value, field in zip(made, list(arrow)[-3:])], schema=arrow)

    spread = chunks.select("piece", *chunks.drop("piece").columns).repartition("key", "chunk")
    return spread.mapInArrow(run, schema)


def _splice(encoded: DataFrame) -> DataFrame:
    """``key, doc_id, copies, n_bytes, n_tokens``; tokens are null where two neighbours have no common place."""
    chunks = W.partitionBy("key").orderBy("chunk")
    common = F.array_min(F.array_intersect(F.transform("before", lambda s: s["at"]), F.transform("left", lambda s: s["at"])))

    def tokens_before(places: str) -> Column:
        return F.filter(places, lambda s: s["at"] == F.col("common")).getItem(0)["n"]

    change = F.when(F.col("chunk") == 0, 0).otherwise(tokens_before("before") - tokens_before("left") - F.col("tokens_of_previous"))
    return (
        encoded.withColumn("before", F.lag("right").over(chunks))
        .withColumn("tokens_of_previous", F.lag("n_tokens").over(chunks))
        .withColumn("common", common)
        .withColumn("change", F.when(F.col("common").isNotNull() | (F.col("chunk") == 0), change))
        .groupBy("key")
        .agg(F.first("doc_id").alias("doc_id"), F.first("copies").alias("copies"), F.sum("n_bytes").alias("n_bytes"),
             F.when(F.count("change") == F.count("*"), F.sum(F.col("n_tokens") + F.col("change"))).alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` per row, as if each text were encoded in one piece.

    Null and empty texts have 0 of both. Repeated rows are each counted. Special
    strings within a text are read as the tokenizer's file says.
    """
    def encode(texts: list[str | None]) -> list[list[int]]:
        if tokenizer_path not in _loaded:
            _loaded[tokenizer_path] = load_tokenizer(tokenizer_path)
        # Copies within a task are encoded once; they are told by a 64-bit hash and their length.
        texts = [text or "" for text in texts]
        keys = [(tokenizer_path, hash(text), len(text)) for text in texts]
        if len(_counted) > 500_000:
            _counted.clear()
        fresh = {key: text for key, text in zip(keys, texts) if key not in _counted}
        batch = _loaded[tokenizer_path].encode_batch_fast(list(fresh.values()), add_special_tokens=False)
        _counted.update((key, len(encoding.ids)) for key, encoding in zip(fresh, batch))
        return [[len(text.encode()) for text in texts], [_counted[key] for key in keys]]

    specials = load_tokenizer(tokenizer_path).get_added_tokens_decoder().values()
    margin = max((len(token.content) for token in specials), default=0) + 1
    is_long = F.coalesce(F.length("text") > chunk + overlap, F.lit(False))
    counted = map_texts(docs.filter(~is_long), "n_bytes long, n_tokens long", encode, at_once=128)

    ship_package(docs.sparkSession)
    # Equal rows are encoded once and given back as often as they came.
    rest = docs.filter(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("key", F.xxhash64("doc_id", "text"))
    while True:
        spliced = write_table(_splice(_encode(_cut(rest, chunk, overlap), tokenizer_path, chunk, overlap, margin)), "spliced-tokens")
        whole = spliced.filter("n_tokens IS NOT NULL").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        counted = counted.unionByName(whole.select("doc_id", "n_bytes", "n_tokens"))
        failed = spliced.filter("n_tokens IS NULL").select("key")
        if failed.isEmpty():
            return counted
        overlap *= WIDEN
        chunk = max(chunk, overlap)
        rest = rest.join(failed, "key", "left_semi")


_loaded: dict[str, object] = {}
_counted: dict[tuple[str, int, int], int] = {}


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, tables_dir), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT)
