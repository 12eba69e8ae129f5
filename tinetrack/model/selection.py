"""Model selection: hyperparameter tuning, cross-validation, learning curves and feature importance.

Each analysis takes a feature table and returns a small report.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tinetrack.model import classifier
from tinetrack.model.settings import FEATURES, BoostingSettings
from tinetrack.operators import metrics
from tinetrack.operators.categories import fit_vocabulary, add_category_index
from tinetrack.operators.split import split_by_label
from tinetrack.parallel import run_concurrently
from tinetrack.scratch import materialise
from tinetrack.sources.records import from_records

_CANDIDATE_SCHEMA = {
    "max_depth": "int",
    "learning_rate": "double",
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "true_pos": "bigint",
    "false_pos": "bigint",
    "false_neg": "bigint",
    "f1": "double",
    "chosen": "boolean",
}
_FOLD_SCHEMA = {
    "fold": "int",
    "test_vehicles": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_positives": "bigint",
    "true_pos": "bigint",
    "false_pos": "bigint",
    "f1": "double",
}
_IMPORTANCE_SCHEMA = {
    "rank": "int",
    "feature": "string",
    "importance": "double",
    "f1_drop": "double",
}


def tune_hyperparameters(
    features: DataFrame,
    model_path: str,
    settings: BoostingSettings,
    depths: Sequence[int] = (5, 15),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Grid-search depth and learning rate on a single split and save the best model.

    The best model has the highest validation F1, with ties broken by lower depth, then lower
    learning rate. All candidates share one training sample and one pass over the validation set.
    """
    spark = features.sparkSession
    split = split_by_label(classifier.labelled_table(features), seed=settings.seed)
    positive_weight = classifier.positive_weight(split.label_rows)
    examples = classifier.TrainingSet.of(split.train).examples(
        settings, positive_weight
    )

    grid = sorted(product(depths, learning_rates))
    fit_jobs = [partial(examples.boost, *params) for params in grid]
    models = _run_fits(spark, fit_jobs, split.train_rows, settings)
    counts = metrics.count_outcomes(
        classifier.predictions_by_model(models, split.test), "model"
    )
    results = sorted(
        metrics.add_metrics(counts).collect(), key=lambda result: result.model
    )
    best_index = max(range(len(grid)), key=lambda index: results[index].f1_1)
    models[best_index].save(model_path)
    split_sizes = (split.train_rows, split.test_rows)
    records = [
        (
            *params,
            *split_sizes,
            r.true_pos,
            r.false_pos,
            r.false_neg,
            r.f1_1,
            index == best_index,
        )
        for index, (params, r) in enumerate(zip(grid, results))
    ]
    return from_records(spark, records, _CANDIDATE_SCHEMA)


def cross_validate(
    features: DataFrame, settings: BoostingSettings, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation grouped by vehicle.

    Each reading is tested once, by a model trained without any readings from its vehicle. Vehicles
    are assigned to folds round-robin in id order.
    """
    spark = features.sparkSession
    labelled = classifier.labelled_table(features)
    vehicles = materialise(fit_vocabulary(labelled, "vehicle_id"), "vehicles")
    fold_column = F.expr(f"slot % {n_folds} AS fold")
    indexed = add_category_index(labelled, "vehicle_id", vehicles, "slot")
    with_folds = materialise(indexed.select(*labelled.columns, fold_column), "folds")
    fold_sizes = (
        vehicles.groupBy(fold_column).agg(F.count("*"), F.sum("count")).collect()
    )
    total_rows = sum(fold_rows for _, _, fold_rows in fold_sizes)

    def evaluate_fold(fold: int, fold_vehicles: int, fold_rows: int) -> tuple:
        model = classifier.fit(with_folds.where(f"fold != {fold}"), settings)
        result = _evaluate(model, with_folds.where(f"fold = {fold}"))
        counts = (fold_vehicles, total_rows - fold_rows, fold_rows)
        return (
            fold,
            *counts,
            result.support_1,
            result.true_pos,
            result.false_pos,
            result.f1_1,
        )

    fit_jobs = [partial(evaluate_fold, *size) for size in sorted(fold_sizes)]
    return from_records(
        spark, _run_fits(spark, fit_jobs, total_rows, settings), _FOLD_SCHEMA
    )


def compute_learning_curve(
    features: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Fit one model and return its train and test ROC AUC after each boosting iteration."""
    split = split_by_label(classifier.labelled_table(features), seed=settings.seed)
    model = classifier.fit(
        split.train, settings, classifier.positive_weight(split.label_rows)
    )
    scores = classifier.scores_by_tree_count(model, split.rows)
    # Use a single grouping key per ROC curve: the tree count, negated for training rows.
    curves = scores.selectExpr(
        "if(split = 'test', trees, -trees) AS curve", "score", "loaded"
    )
    return (
        metrics.compute_roc_auc(curves, "curve")
        .groupBy(F.abs("curve").alias("trees"))
        .agg(
            F.expr(f"bigint({split.train_rows}) AS train_rows"),
            F.expr(f"bigint({split.test_rows}) AS test_rows"),
            F.expr("max(if(curve < 0, auc, NULL)) AS train_auc"),
            F.expr("max(if(curve > 0, auc, NULL)) AS test_auc"),
        )
    )


def compute_feature_importance(
    features: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Rank the features by their share of the total split gain.

    Gain is measured on the training set and is biased towards high-cardinality features.
    ``f1_drop`` is an ablation check: the decrease in test F1 when the feature is null in every row.
    """
    split = split_by_label(classifier.labelled_table(features), seed=settings.seed)
    model = classifier.fit(
        split.train, settings, classifier.positive_weight(split.label_rows)
    )
    gains = classifier.split_gains(model)

    used_features = [name for name in FEATURES if gains[name]]
    ablations = split.test.withColumn(
        "hidden", F.explode(F.lit(["", *used_features]))
    ).withColumns(
        {name: F.expr(f"if(hidden = '{name}', NULL, {name})") for name in used_features}
    )
    counts = metrics.count_outcomes(classifier.score(model, ablations), "hidden")
    f1 = dict(metrics.add_metrics(counts).select("hidden", "f1_1").collect())

    ranked_features = sorted(FEATURES, key=lambda name: (-gains[name], name))
    records = [
        (rank, name, gains[name], f1[""] - f1.get(name, f1[""]))
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return from_records(features.sparkSession, records, _IMPORTANCE_SCHEMA)


def _run_fits(
    spark: SparkSession,
    fit_jobs: Sequence[Callable],
    n_rows: int,
    settings: BoostingSettings,
) -> list:
    """Run small fits concurrently to use idle cores, large ones serially to limit memory pressure."""
    n_tasks = min(n_rows, settings.max_fit_rows) / settings.fit_rows_per_task
    if n_tasks > spark.sparkContext.defaultParallelism:
        return [fit() for fit in fit_jobs]
    return run_concurrently(spark, *fit_jobs)


def _evaluate(model: PipelineModel, df: DataFrame) -> Row:
    return metrics.add_metrics(
        metrics.count_outcomes(classifier.score(model, df))
    ).first()
