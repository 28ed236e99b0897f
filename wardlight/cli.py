"""Command-line interface with one subcommand per job. Run `python -m wardlight --help` for the list."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs import (
    cleaning,
    closing,
    dimensions,
    full_run,
    loading,
    maintenance,
    publishing,
    summaries,
)
from wardlight.jobs import queries as job_queries
from wardlight.jobs.quarantine import RejectedRowsError, set_aside
from wardlight.models import predictions
from wardlight.models import queries as model_queries
from wardlight.plans import queries as report_queries
from wardlight.plans.constraints import enforce_schema
from wardlight.plans.updates import stays_as_of
from wardlight.schema import UPDATE_SCHEMA
from wardlight.scratch import materialize
from wardlight.session import build_session
from wardlight.sources import catalog, csv_files, database, editions
from wardlight.sources.dataset import stream_parquet
from wardlight.streaming import alerts, live_tables
from wardlight.streaming import queries as stream_queries
from wardlight.streaming.ingest import CleanAndLoad

QUERIES = {
    name: function
    for module in (report_queries, job_queries, stream_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_FEED_JOBS = {
    "current-stays": live_tables.CurrentStays,
    "monthly-revenue": live_tables.MonthlyRevenue,
    "emergency-windows": live_tables.EmergencyWindows,
    "critical-alerts": alerts.CriticalAlerts,
    "readmission-alerts": alerts.ReadmissionAlerts,
}
_FEED_AND_TABLE_JOBS = {
    "open-stays": live_tables.OpenStays,
    "billing-alerts": alerts.BillingAlerts,
}

# Argument definitions for all subcommands. Each subcommand takes those in its function's signature.
_ARGUMENTS = {
    "raw": {"help": "raw CSV file or folder"},
    "clean": {"help": "clean CSV folder"},
    "table": {
        "help": "name of the admissions table; a catalog table that is only read may also be a Parquet path"
    },
    "updates": {"help": "folder of Parquet files with the update feed"},
    "output": {"help": "folder for the job's results and progress"},
    "dataset": {"help": "dataset folder, with one <table>.parquet per table"},
    "history": {"help": "folder written by the history command"},
    "delivery": {"help": "name under which this delivery is counted once"},
    "model_path": {"help": "folder of the saved model"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "job": {"choices": [*_FEED_JOBS, *_FEED_AND_TABLE_JOBS]},
    "model": {"choices": list(predictions.PREDICTORS)},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "ISO time; UTC unless it has an offset",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the day on which training data ends and predictions begin",
    },
    "through": {
        "type": date.fromisoformat,
        "help": "any day of the last month to close, which should have ended",
    },
    "keep": {
        "type": int,
        "help": "how many of the newest versions are still needed; 2 by default",
    },
    "quarantine": {"help": "folder for rejected rows"},
    "dates": {
        "help": "a date pattern to accept besides yyyy-MM-dd, such as MM/dd/yyyy"
    },
    "every": {
        "help": 'keep running with this interval, such as "5 minutes"; by default stop when caught up'
    },
    "strict": {
        "action": "store_true",
        "help": "fail and write nothing if any row is rejected",
    },
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted text",
    },
    "recreate": {"action": "store_true", "help": "drop and create the table first"},
}


def create_table(spark: SparkSession, table: str) -> None:
    """Create an empty admissions table, dropping any existing one."""
    catalog.recreate_table(spark, table)


def clean(
    spark: SparkSession,
    raw: str,
    clean: str,
    quarantine: str | None = None,
    strict: bool = False,
    multiline: bool = False,
    dates: str | None = None,
) -> tuple:
    """Convert raw CSV files into typed, deduplicated clean CSV."""
    return cleaning.clean_csv_files(
        spark, raw, clean, quarantine, strict, multiline, dates
    )


def load(
    spark: SparkSession,
    clean: str,
    table: str,
    quarantine: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> tuple:
    """Append clean CSV to the table."""
    return loading.load_csv_files(spark, clean, table, quarantine, strict, multiline)


def load_new(
    spark: SparkSession,
    clean: str,
    table: str,
    quarantine: str,
    multiline: bool = False,
) -> str:
    """Append only the clean rows that are not already in the table."""
    records = csv_files.read_clean_csv(spark, clean, multiline)
    return f"{loading.load_new_rows(records, table, quarantine).count()} rows appended"


def load_files(
    spark: SparkSession, clean: str, table: str, output: str, multiline: bool = False
) -> DataFrame:
    """Load each clean file atomically, skipping files already processed."""
    records = csv_files.read_clean_csv(spark, clean, multiline)
    return loading.load_files_atomically(
        records, table, f"{output}/ledger", f"{output}/quarantine"
    )


def rebuild(
    spark: SparkSession,
    raw: str,
    table: str,
    quarantine: str,
    strict: bool = False,
    multiline: bool = False,
    dates: str | None = None,
    clean: str | None = None,
) -> tuple:
    """Drop and rebuild the table from raw CSV files, staging clean CSV in the --clean folder if given."""
    return loading.rebuild_table(
        spark, raw, table, quarantine, None, strict, multiline, dates, clean
    )


def analyse(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the ten standard analyses of the table."""
    return publishing.publish_analyses(spark, table, output)


def dashboard(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the six dashboard panels of the table."""
    return publishing.refresh_dashboard(spark, table, output).groupBy("panel").count()


def star_schema(spark: SparkSession, table: str, output: str) -> None:
    """Publish the table as a fact table and five dimension tables for dashboard tools."""
    dimensions.publish_star_schema(catalog.scan_table(spark, table), output)


def run(
    spark: SparkSession,
    raw: str,
    table: str,
    output: str,
    strict: bool = False,
    multiline: bool = False,
    dates: str | None = None,
) -> DataFrame:
    """Clean, load and analyse in one restartable run."""
    return full_run.run_from_raw_files(
        spark, raw, table, output, None, strict, multiline, dates
    )


def merge_updates(spark: SparkSession, updates: str, table: str) -> None:
    """Merge the update feed into the table."""
    maintenance.merge_updates(spark.read.schema(UPDATE_SCHEMA).parquet(updates), table)


def remove_copies(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the table without exact duplicates."""
    return maintenance.deduplicate_table(spark, table).orderBy(F.desc("month_start"))


def superseded(spark: SparkSession, table: str, keep: int = 2) -> str:
    """List the folders of superseded table versions, which can be deleted with external storage tools."""
    if keep < 1:
        raise SystemExit("The current version must be kept.")
    return "\n".join(list(catalog.versions(spark, table).values())[keep:])


def history(spark: SparkSession, updates: str, output: str) -> None:
    """Publish the version history of every stay in the update feed."""
    maintenance.publish_history(
        spark.read.schema(UPDATE_SCHEMA).parquet(updates), output
    )


def analyse_as_of(
    spark: SparkSession, history: str, moment: datetime, output: str
) -> DataFrame:
    """Publish the ten analyses for a point-in-time snapshot of the stays in the update feed."""
    versions = editions.read_published(spark, history, "stay_versions")
    snapshot = stays_as_of(
        versions,
        F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)),
    )
    return publishing.control_totals(
        publishing.write_reports(snapshot, publishing.ANALYSES, output)
    )


def summarize(spark: SparkSession, table: str, output: str) -> None:
    """Store a summary of the table per hospital and month."""
    summaries.create_monthly_summary(catalog.scan_table(spark, table), output)


def add_to_summary(
    spark: SparkSession, clean: str, delivery: str, output: str, multiline: bool = False
) -> str:
    """Add a delivery of clean CSV to the stored summary."""
    added = summaries.add_to_monthly_summary(
        csv_files.read_clean_csv(spark, clean, multiline), delivery, output
    )
    return f"{delivery} {'added' if added else 'was counted already'}"


def close_months(
    spark: SparkSession, table: str, updates: str, through: date, output: str
) -> DataFrame:
    """Record how the update feed restates each hospital's monthly totals, for every month not yet closed."""
    feed = spark.read.schema(UPDATE_SCHEMA).parquet(updates)
    return (
        closing.close_months(catalog.scan_table(spark, table), feed, output, through)
        .groupBy("close_month")
        .count()
    )


def load_database(
    spark: SparkSession,
    clean: str,
    table: str,
    quarantine: str,
    strict: bool = False,
    multiline: bool = False,
    recreate: bool = False,
) -> str:
    """Append clean CSV to a database table in one commit. Requires WARDLIGHT_JDBC_URL, _USER and _PASSWORD."""
    target_db = database.Database.from_environment()
    valid, rejected = enforce_schema(csv_files.read_clean_csv(spark, clean, multiline))
    rejected_count = set_aside(rejected, quarantine, strict)
    if recreate:
        database.recreate_table(spark, target_db, table)
    with database.one_commit(spark, target_db, table) as write_rows:
        write_rows(valid)
    return f"{rejected_count} rows rejected"


def analyse_database(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the ten analyses of a database table. Requires WARDLIGHT_JDBC_URL, _USER and _PASSWORD."""
    admissions = materialize(
        database.scan_table(spark, database.Database.from_environment(), table)
    )
    return publishing.control_totals(
        publishing.write_reports(admissions, publishing.ANALYSES, output)
    )


def stream_raw(
    spark: SparkSession, raw: str, output: str, every: str | None = None
) -> str:
    """Clean and load raw CSV files as they arrive."""
    return f"{CleanAndLoad(spark, output).run(csv_files.stream_raw_csv(spark, raw), every).count()} rows stored"


def stream_updates(
    spark: SparkSession,
    job: str,
    updates: str,
    output: str,
    table: str | None = None,
    every: str | None = None,
) -> str:
    """Run a streaming job on the update feed. The open-stays and billing-alerts jobs also require --table."""
    if job in _FEED_JOBS:
        streaming_job = _FEED_JOBS[job](spark, output)
    elif table:
        streaming_job = _FEED_AND_TABLE_JOBS[job](
            spark, output, catalog.scan_table(spark, table)
        )
    else:
        raise SystemExit(f"{job} needs --table.")
    return f"{streaming_job.run(stream_parquet(spark, updates, UPDATE_SCHEMA), every).count()} rows stored"


def train(
    spark: SparkSession, model: str, table: str, cutoff: date, model_path: str
) -> None:
    """Train a model on the data available before the cutoff date, and save it."""
    predictor = predictions.PREDICTORS[model]
    predictor.train(
        predictor.prepare(catalog.scan_table(spark, table)), cutoff, model_path
    )


def predict(
    spark: SparkSession,
    model: str,
    table: str,
    cutoff: date,
    model_path: str,
    output: str,
) -> None:
    """Write a saved model's predictions for stays on or after the cutoff date."""
    predictor = predictions.PREDICTORS[model]
    predictor.predict(
        predictor.prepare(catalog.scan_table(spark, table)), cutoff, model_path
    ).write.parquet(output)


def query(
    spark: SparkSession, name: str, dataset: str, output: str | None = None
) -> DataFrame | None:
    """Run a report, job, streaming or model query on a dataset folder, and show or write its result."""
    result = QUERIES[name](spark, dataset)
    return result.write.parquet(output) if output else result


COMMANDS: Sequence[Callable] = (
    create_table,
    clean,
    load,
    load_new,
    load_files,
    rebuild,
    analyse,
    dashboard,
    star_schema,
    run,
    merge_updates,
    remove_copies,
    superseded,
    history,
    analyse_as_of,
    summarize,
    add_to_summary,
    close_months,
    load_database,
    analyse_database,
    stream_raw,
    stream_updates,
    train,
    predict,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Hospital admissions on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if command is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query_name}: {QUERIES[query_name].__doc__}"
                for query_name in sorted(QUERIES)
            )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
            else:
                subparser.add_argument(
                    f"--{parameter.name}",
                    default=parameter.default,
                    **_ARGUMENTS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    # Tables must outlive the process, so the catalog has to be a metastore.
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.sql.catalogImplementation": "hive"}
    )
    try:
        result = arguments.pop("command")(spark, **arguments)
    except RejectedRowsError as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
