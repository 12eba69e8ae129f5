"""Evaluation metrics for a binary classifier.

All metrics except ROC AUC derive from the four counts of :func:`count_outcomes`, so they share
a single aggregation. 0/0 is treated as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.functions.ratios import safe_divide
from tinetrack.operators.ordered import OrderedRows, Ordering, RunningAggregate
from tinetrack.scratch import materialise

# Maps each outcome to its (actual, predicted) labels.
OUTCOMES = {
    "true_neg": (0, 0),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_pos": (1, 1),
}


def count_outcomes(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count the :data:`OUTCOMES` of ``prediction`` against ``loaded``, overall or per group."""
    count_exprs = [
        F.expr(f"count_if(loaded = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return predictions.groupBy(*group_cols).agg(*count_exprs)


def add_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, the AUC of the hard labels, and precision, recall, F1 and support by class."""
    metrics = {"readings": F.expr(" + ".join(OUTCOMES))}
    metrics["accuracy"] = safe_divide("true_pos + true_neg", " + ".join(OUTCOMES))
    for label, (tp, fn, fp) in enumerate(
        [("true_neg", "false_pos", "false_neg"), ("true_pos", "false_neg", "false_pos")]
    ):
        metrics[f"support_{label}"] = F.expr(f"{tp} + {fn}")
        metrics[f"precision_{label}"] = safe_divide(tp, f"{tp} + {fp}")
        metrics[f"recall_{label}"] = safe_divide(tp, f"{tp} + {fn}")
        metrics[f"f1_{label}"] = safe_divide(f"2 * {tp}", f"2 * {tp} + {fn} + {fp}")
    auc = F.expr("if(support_0 > 0 AND support_1 > 0, (recall_0 + recall_1) / 2, NULL)")
    return counts_df.withColumns(metrics).withColumn("auc", auc)


def build_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot the four outcome counts into rows of ``actual``, ``predicted`` and ``readings``."""
    stack_args = ", ".join(
        f"{labels[0]}, {labels[1]}, {name}" for name, labels in OUTCOMES.items()
    )
    return counts_df.selectExpr(
        f"stack({len(OUTCOMES)}, {stack_args}) AS (actual, predicted, readings)"
    )


def build_classification_report(counts_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    weighted_sum = "({0}_0 * support_0 + {0}_1 * support_1)"
    formulas = {
        "0": ("{0}_0", "support_0"),
        "1": ("{0}_1", "support_1"),
        "accuracy": ("accuracy", "readings"),
        "macro avg": ("({0}_0 + {0}_1) / 2", "readings"),
        "weighted avg": (weighted_sum + " / greatest(readings, 1)", "readings"),
    }
    stack_args = []
    for entry, (formula, support) in formulas.items():
        stack_args += [
            f"'{entry}'",
            *map(formula.format, ("precision", "recall", "f1")),
            support,
        ]
    output_cols = "entry, precision_value, recall_value, f1, support"
    return add_metrics(counts_df).selectExpr(
        f"stack({len(formulas)}, {', '.join(stack_args)}) AS ({output_cols})"
    )


def compute_metrics_by_vehicle(predictions: DataFrame) -> DataFrame:
    """Compute metrics for the loaded class, per vehicle and for the whole fleet."""
    per_vehicle_df = count_outcomes(predictions, "vehicle_id")
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row_df = predictions.sparkSession.sql("SELECT NULL, 0, 0, 0, 0")
    rollup_df = (
        per_vehicle_df.union(zero_row_df)
        .rollup("vehicle_id")
        .agg(
            F.grouping("vehicle_id").alias("pooled"),
            *(F.sum(c).alias(c) for c in OUTCOMES),
        )
        .where("pooled = 1 OR vehicle_id IS NOT NULL")
    )
    return add_metrics(rollup_df).selectExpr(
        "if(pooled = 1, 'fleet', 'vehicle') AS scope",
        "coalesce(vehicle_id, '') AS vehicle_id",
        "readings",
        "accuracy",
        "precision_1",
        "recall_1",
        "f1_1",
        "auc",
    )


def compute_roc_auc(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` against ``loaded`` for each value of ``group_col``.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting half. A
    cumulative count of negatives below each distinct score avoids generating the pairs.
    """
    histogram = scored_df.groupBy(group_col, "score").agg(
        F.expr("count_if(loaded = 1) AS ones"), F.expr("count_if(loaded = 0) AS zeros")
    )
    series = OrderedRows.of(
        materialise(histogram, "scores"), Ordering(group_col, ("score",))
    )
    cumulative_df = series.with_running(
        zeros_so_far=RunningAggregate.sum(F.col("zeros"))
    ).result()
    u_statistic = "sum(ones * (zeros_so_far - zeros / 2))"
    return cumulative_df.groupBy(group_col).agg(
        F.sum("ones").alias("positives"),
        F.sum("zeros").alias("negatives"),
        F.expr(f"try_divide({u_statistic}, double(sum(ones)) * sum(zeros)) AS auc"),
    )
