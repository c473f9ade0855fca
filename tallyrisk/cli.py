"""Command-line interface. Each batch or streaming job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.jobs import (
    audit,
    cleansing,
    imports,
    maintenance,
    scoring,
    training,
    training_sets,
)
from tallyrisk.models.fitting import NotConvergedError
from tallyrisk.models.logistic import ModelUnavailableError
from tallyrisk.plans.catalog import named_queries
from tallyrisk.session import build_session
from tallyrisk.sources.filesystem import (
    MalformedFileError,
    MissingInputError,
    join_path,
)
from tallyrisk.sources.writers import write_table
from tallyrisk.stores.journal import RewrittenFileError
from tallyrisk.streaming import customers, service, transactions
from tallyrisk.streaming.runner import Pace

COMMANDS = (
    training_sets.build_training_set,
    training_sets.build_training_set_from_deliveries,
    training_sets.build_basic_training_set,
    training_sets.build_cleansed_training_set,
    training_sets.export_scoring_records,
    audit.audit_inputs,
    imports.import_ledger_export,
    imports.ingest_json_records,
    cleansing.ingest_ledger,
    cleansing.ingest_labels,
    cleansing.dedupe_ledger,
    cleansing.cleanse_labels,
    maintenance.merge_ledger_deliveries,
    maintenance.merge_label_deliveries,
    maintenance.refresh_feature_store,
    maintenance.store_monthly_features,
    maintenance.retain_recent_ledger,
    training.train_default_model,
    training.train_rich_model,
    training.train_description_model,
    training.publish_logistic_weights,
    training.retrain_and_promote,
    scoring.validate_requests,
    scoring.score_keyed_requests,
    scoring.score_unkeyed_requests,
    scoring.serve_requests,
    scoring.score_with_estimator,
    scoring.reconcile_requests,
    scoring.score_customers,
    transactions.stream_ingest,
    transactions.stream_dedupe,
    transactions.stream_outlier_alerts,
    customers.stream_customer_features,
    customers.stream_rolling_totals,
    customers.stream_customer_scores,
    service.stream_answers,
    service.stream_service_health,
    service.stream_prediction_outcomes,
)

_EXPECTED_FAILURES = (
    MissingInputError,
    MalformedFileError,
    RewrittenFileError,
    ModelUnavailableError,
    NotConvergedError,
)

_LOG = logging.getLogger("tallyrisk")


class _ErrorCountHandler(logging.Handler):
    """Count logged errors so the exit status reflects jobs that log an error and return early."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if it fails or logs an error, such as a missing model."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "every" in options:
        options["pace"] = Pace(
            every=options.pop("every"), max_files=options.pop("max_files")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOG.setLevel(logging.INFO)
    error_counter = _ErrorCountHandler()
    _LOG.addHandler(error_counter)
    try:
        result = command(build_session(), **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    except _EXPECTED_FAILURES as error:
        _LOG.error("%s", error)
    finally:
        _LOG.removeHandler(error_counter)
    return 1 if error_counter.errors else 0


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    result = named_queries()[name](spark, data)
    if output:
        write_table(result, join_path(output, name))
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyrisk", description="Ledger audits, features and default scoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )

    queries = named_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query over a data folder. Its own help lists them.",
        epilog="\n".join(
            f"{name:30} {inspect.getdoc(query_fn)}"
            for name, query_fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output",
        help="write the result below this folder instead of showing its start",
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is inspect.Parameter.empty:
            parser.add_argument(option, required=True, metavar="PATH")
        elif isinstance(default, Pace):
            parser.add_argument(
                "--every", help='keep running at this interval, such as "1 minute"'
            )
            parser.add_argument("--max-files", type=int, help="files per micro-batch")
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is None:
            parser.add_argument(option, metavar="PATH")
        else:
            parser.add_argument(
                option, type=type(default), default=default, help=f"default: {default}"
            )
    parser.set_defaults(command=command)
