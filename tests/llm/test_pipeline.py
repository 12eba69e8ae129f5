import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
)
from tests.support import collect_column
from tinetrack.llm.frames import read_table


@pytest.fixture
def side_tables(spark, tmp_path) -> str:
    """Write all-positive labels and a ``LONG_TEXT`` suffix benchmark; return their directory."""
    labels = spark.range(7, 9).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality")
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items = documents(spark, [LONG_TEXT[-300:], None]).toDF("item_id", "text")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_edge_case_rows_and_extra_columns(spark, side_tables):
    docs = create_edge_case_documents(spark)
    for name, apply_stage in corpus_pipeline.STAGES:
        assert_only_adds_columns(docs)
        apply_stage(spark, docs, side_tables).write.parquet(f"{side_tables}/{name}")
        docs = spark.read.parquet(f"{side_tables}/{name}")
    assert collect_column(docs.where("start = 0"), "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        8,
    ]


def test_empty_corpus(spark, side_tables):
    documents(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).collect() == []
