"""Clean a corpus of documents and mix its sources, as stages that each read what the one before wrote.

    python -c "import corpus_pipeline, tillsight.session as s; corpus_pipeline.run(s.build_session(), 'tables').write.parquet('mix')"

``tables`` holds ``documents``, ``labels`` and ``benchmark``. Rejected are toxic
documents, lines seen before, all but one document of each near-duplicate group,
and documents that hold benchmark questions; the rest is mixed to the target
weights of its sources, repeated documents appearing once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import find_benchmark_leaks
from tillsight.llm.line_dedup import drop_repeated_lines
from tillsight.llm.mixing import mix_documents
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.toxicity import fit_toxicity, score_toxicity
from tillsight.session import write_result
from tillsight.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is rejected; a null id never is."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).filter("score >= 0.5"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred before; ``n_chars`` follows the text. One that keeps no line by this goes."""
    cleaned = drop_repeated_lines(docs).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).drop("n_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Of rows that repeat with their id and text, one stays."""
    groups = near_duplicates(docs)
    kept = _without(docs, groups.filter("component_id < doc_id"))
    repeated = groups.groupBy("doc_id").count().filter("count > 1")
    return _without(kept, repeated).unionByName(kept.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return _without(docs, find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, numbered by ``copy``."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each one's result before the next reads it. Only the last one's stays."""
    def stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = write_result(spark, lambda: stage(spark, docs, sf_dir), f"corpus-{name}")
        return STAGES[-1][1](spark, docs, sf_dir)

    return write_result(spark, stages, f"corpus-{STAGES[-1][0]}")
