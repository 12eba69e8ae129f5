"""Command-line interface: ``python -m tinetrack <job> ...``."""

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tinetrack.model import training
from tinetrack.model.settings import FULL_SETTINGS
from tinetrack.operators import metrics
from tinetrack.plans import consolidation, ingestion, models
from tinetrack.schema import to_ddl
from tinetrack.scratch import save, scratch_scope
from tinetrack.session import get_session
from tinetrack.sources.consolidated_csv import read_consolidated
from tinetrack.sources.database import DatabaseTable
from tinetrack.sources.landing import RECORD_FILES_PER_BATCH, LandingFolder
from tinetrack.sources.log_folder import read_manifest
from tinetrack.sources.store import ReadingStore
from tinetrack.sources.tables import TABLES
from tinetrack.streaming.uploads import ContinuousIngest

PASSWORD_ENV_VAR = "TINETRACK_DB_PASSWORD"

# Polling interval for files added to the landing folder without a delivery record.
_LOOSE_FILE_SECONDS = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tinetrack").setLevel(logging.INFO)
    spark = get_session()
    with scratch_scope(spark):
        args.job(spark, args)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    manifest = read_manifest(spark, args.manifest)
    result = consolidation.consolidate_folder(
        spark, args.input_dir, args.output_dir, manifest, strict=args.strict
    )
    result.summary.show(truncate=False)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    result = consolidation.clean_folder(spark, args.input_dir, args.output_dir)
    result.retention.orderBy("kept_pct").show(truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    run = models.train_from_readings(
        _read_training_input(spark, args.readings),
        args.model_dir,
        args.run_name,
        replace(
            FULL_SETTINGS,
            trees=args.trees,
            max_depth=args.max_depth,
            max_fit_rows=args.max_fit_rows,
        ),
        args.experiment,
        across_vehicles=not args.per_vehicle,
    )
    test_predictions = run.predictions.where("split = 'test'")
    test_predictions.orderBy("row_id").select("row_id", "loaded", "prediction").show(10)
    counts = metrics.count_outcomes(test_predictions)
    metrics.build_confusion_matrix(counts).show()
    metrics.build_classification_report(counts).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.run_name:
        model = training.load_latest_model(spark, args.model_dir, args.run_name)
    else:
        model = training.load_production_model(spark, args.model_dir)
    readings = spark.read.schema(to_ddl(TABLES["stored_readings"])).parquet(args.store)
    predictions = save(
        models.score_store(model, readings), f"{args.output_dir}/predictions"
    )
    predictions.groupBy("prediction").count().show()


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    uploads = spark.read.schema(to_ddl(TABLES["uploads"])).parquet(args.uploads)
    LandingFolder(spark, args.landing_dir).deliver(uploads)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store(spark, args)
    _show_totals(
        ingestion.ingest_folder(
            spark, args.landing_dir, store, args.report_dir
        ).receipts
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ContinuousIngest(
        spark, args.landing_dir, _open_store(spark, args), args.report_dir
    )
    query = job.start(job.source(args.record_files_per_batch), args.every)
    while not query.awaitTermination(_LOOSE_FILE_SECONDS):
        job.landing.deliver_loose_files()
    _show_totals(job.receipts.read())


def _ingest_database(spark: SparkSession, args: argparse.Namespace) -> None:
    files = LandingFolder(spark, args.landing_dir).read()
    table = _open_database(spark, args)
    table = replace(table, is_typed=not args.as_text, time_column=args.time_column)
    _show_totals(ingestion.ingest_to_database(files, table, args.report_dir).receipts)


def _clear_database(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_database(spark, args).clear()


def _open_database(spark: SparkSession, args: argparse.Namespace) -> DatabaseTable:
    options = dict(option.split("=", 1) for option in args.option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return DatabaseTable(spark, args.url, args.table, options)


def _read_training_input(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(to_ddl(TABLES["forklift_readings"])).parquet(path)
    return read_consolidated(spark, path)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> ReadingStore:
    return (ReadingStore.text if args.as_text else ReadingStore.typed)(
        spark, args.store
    )


def _show_totals(receipts: DataFrame) -> None:
    receipts.drop("upload_id").selectExpr("1 AS files", "*").groupBy(
        "status"
    ).sum().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tinetrack", description="Fleet telemetry jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job, summary: str, **paths: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument, help_text in paths.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    log_args = {
        "input_dir": "folder of raw vehicle logs",
        "output_dir": "folder for the results",
    }
    sub = add_command(
        "consolidate",
        _consolidate,
        "write one on-duty CSV per vehicle category",
        **log_args,
    )
    sub.add_argument(
        "--manifest", required=True, help="CSV or Parquet of file_name, category"
    )
    sub.add_argument(
        "--strict", action="store_true", help="drop impossible positions and times"
    )
    add_command("clean", _clean, "clean all logs strictly into one table", **log_args)

    sub = add_command(
        "train",
        _train,
        "train, evaluate and record the load classifier",
        readings="consolidated CSV, or a table whose name ends in .parquet",
        model_dir="folder for models and the run history",
    )
    sub.add_argument("--experiment", default=training.DEFAULT_EXPERIMENT)
    sub.add_argument("--run-name", default=training.DEFAULT_RUN_NAME)
    sub.add_argument("--max-fit-rows", type=int, default=FULL_SETTINGS.max_fit_rows)
    sub.add_argument("--trees", type=int, default=FULL_SETTINGS.trees)
    sub.add_argument("--max-depth", type=int, default=FULL_SETTINGS.max_depth)
    sub.add_argument(
        "--per-vehicle", action="store_true", help="let no vehicle affect another"
    )

    sub = add_command(
        "score",
        _score,
        "predict the load state of every stored reading",
        model_dir="folder that train wrote to",
        store="folder of the typed store",
        output_dir="folder for the predictions",
    )
    sub.add_argument(
        "--run-name", help="use the newest run of this name, not the promoted one"
    )

    landing_args = {"landing_dir": "folder of uploaded CSV files"}
    report_args = {"report_dir": "folder for receipts and rejects"}
    store_args = {"store": "folder of the store", **report_args}
    add_command(
        "deliver",
        _deliver,
        "land uploads as files",
        uploads="table of uploads",
        **landing_args,
    )
    ingest = add_command(
        "ingest",
        _ingest,
        "store the new readings of all uploads",
        **landing_args,
        **store_args,
    )
    watch = add_command(
        "watch",
        _watch,
        "store the uploads since the last run",
        **landing_args,
        **store_args,
    )
    for sub in (ingest, watch):
        sub.add_argument(
            "--as-text", action="store_true", help="store the fields unparsed"
        )
    watch.add_argument(
        "--every", help='keep running and look at this interval, such as "1 minute"'
    )
    watch.add_argument(
        "--record-files-per-batch", type=int, default=RECORD_FILES_PER_BATCH
    )

    url_args = {"url": f"JDBC URL; the password is read from {PASSWORD_ENV_VAR}"}
    insert_args = {**landing_args, **url_args, **report_args}
    insert = add_command(
        "ingest-database", _ingest_database, "ingest into a database", **insert_args
    )
    insert.add_argument(
        "--as-text", action="store_true", help="the table holds unparsed text"
    )
    insert.add_argument("--time-column", default=DatabaseTable.time_column)
    clear = add_command(
        "clear-database", _clear_database, "delete all rows of the table", **url_args
    )
    for sub in (insert, clear):
        sub.add_argument("--table", default=DatabaseTable.name)
        sub.add_argument(
            "--option", action="append", default=[], help="JDBC option as name=value"
        )
    return parser
