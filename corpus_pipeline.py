"""Prepare a training corpus: drop toxic, low-quality and duplicate documents, and pack the rest.

A stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `labels` tables. Each stage is fit on and applied to the previous stage's output.
All stages handle empty input, null text and duplicate rows, and the filters preserve all input
columns regardless of their names.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from calltrail.llm.minhash import MinHash
from calltrail.llm.near_duplicates import drop_near_duplicates
from calltrail.llm.plans import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, packing_layout
from calltrail.llm.quality import fit_quality, score_quality
from calltrail.llm.tables import read_corpus_table
from calltrail.llm.toxicity import fit_toxicity, score_toxicity
from calltrail.sources.files import FileSystemClient
from calltrail.sources.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_toxicity(_nest_row_with_text(docs), model)
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null or blank text."""
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_quality(_nest_row_with_text(docs), model)
    return scored.filter(col("quality.score") >= QUALITY_THRESHOLD).select("document.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Drop rows without an id."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text counts as one end token."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage is written to `<target>/<name>` as Parquet and read back for the next. By default
    `target` is a new directory under `spark.checkpoint.dir`. Given the `target` of an earlier run
    on the same tables, the pipeline resumes after the last completed stage. Partial output from
    an interrupted stage is neither reused nor removed; it raises `FileExistsError`.
    """
    target = target or new_run_dir(spark, "corpus")
    fs = FileSystemClient(spark, target)
    completed = list(
        takewhile(lambda name: fs.exists(f"{target}/{name}/_SUCCESS"), dict(STAGES))
    )
    for name, _ in STAGES[len(completed) :]:
        if fs.names_in(f"{target}/{name}"):
            raise FileExistsError(
                f"{target}/{name} is unfinished or out of date; remove it first"
            )

    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            stage(spark, docs, sf_dir).write.mode("append").parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct to avoid name collisions with scores."""
    return docs.select("text", struct("*").alias("document"))
