"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All but the last preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from tinetrack.llm import jobs
from tinetrack.llm.decontamination import drop_contaminated
from tinetrack.llm.frames import read_documents, read_table
from tinetrack.llm.jaccard_join import drop_near_duplicates
from tinetrack.llm.markov import fit_randomness_model, generate_labelled_samples
from tinetrack.llm.quality import fit_sampler_to_labels
from tinetrack.llm.secret_scan import redact_secrets
from tinetrack.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return fit_sampler_to_labels(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving the surrounding text."""
    return redact_secrets(docs, fit_randomness_model(generate_labelled_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences: one row per chunk, with its position and token ``ids``."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written as Parquet to a new ``<output_dir>/<stage name>`` directory and
    read back for the next stage. ``output_dir`` defaults to a shared scratch path on the cluster.

    Null and empty texts count as duplicates of each other, so at most one is kept; the same goes
    for duplicate rows. Null ids sort last, other nulls have no effect, and an empty corpus yields
    no rows. Extra columns pass through every stage except packing, which drops them.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        result = apply_stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
