from itertools import accumulate

from pyspark.sql import functions as F

from tests.support import collect_column, collect_tuples
from tinetrack.llm.arrays import prefix_scan
from tinetrack.llm.frames import bounded_sample, join_group_aggregates


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 9000, 1, n_partitions), 50, "id")
        for n_partitions in (1, 7)
    )
    assert len(collect_column(single_partition, "id")) == 50 and collect_column(
        single_partition, "id"
    ) == collect_column(multi_partition, "id")


def test_joins_each_row_to_its_group_aggregate_once(spark):
    df = spark.range(600).selectExpr("id", "if(id < 500, 0, id div 2) AS key")
    joined_df = join_group_aggregates(df, "key", "id", F.min("id").alias("least"))
    assert collect_tuples(joined_df, "id", "least") == [
        (n, 0 if n < 500 else n - n % 2) for n in range(600)
    ]


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    values = F.expr("slice(sequence(1, 40), 1, int(id))")
    totals = spark.range(35).select("id", prefix_scan(values, lambda a, b: a + b))
    assert collect_tuples(totals) == [
        (n, list(accumulate(range(1, n + 1)))) for n in range(35)
    ]
