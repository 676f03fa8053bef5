"""Commands for querying tables and reports, and for scoring with saved models."""

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli.commands import add_command
from tillwatch.operators import paging
from tillwatch.operators.explorer import Search
from tillwatch.plans import dashboard, scoring, searching
from tillwatch.queries import catalogue
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import SCORE_REQUEST_SCHEMA
from tillwatch.sources import tables


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """List one page of transactions matching all the given filters, ordered by ID."""
    filters = Search(
        **{field.name: getattr(args, field.name) for field in fields(Search)}
    )
    return searching.fetch_page(spark, args.data_dir, filters, args.page, args.per_page)


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the fraud probability, decision and risk level for a single payment."""
    request_df = create_local_dataframe(
        spark, [{"model_name": args.model, "body": args.body}], SCORE_REQUEST_SCHEMA
    )
    return scoring.answer_requests(request_df, args.model_dir).drop("request_id")


def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a table of scoring requests."""
    return scoring.answer_requests(
        tables.read_table(spark, args.requests, SCORE_REQUEST_SCHEMA), args.model_dir
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the fraud probability, decision and risk level for every cleaned transaction."""
    transactions_df = tables.read_clean_transactions(spark, args.data_dir)
    return scoring.score_transactions(
        transactions_df, args.model_dir, ["transaction_id"], args.model
    )


def overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the stored summary metrics and the anomaly count."""
    return dashboard.overview(spark, args.report_dir)


def charts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every metric in the stored reports by chart, along with any missing reports."""
    return dashboard.views(spark, args.report_dir)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    return catalogue.get_queries_by_name()[args.name](spark, args.data_dir)


def list_queries(spark: SparkSession, _: Namespace) -> DataFrame:
    """List the predefined queries and what each returns."""
    records = [
        {"name": name, "returns": query_fn.__doc__.splitlines()[0]}
        for name, query_fn in catalogue.get_queries_by_name().items()
    ]
    return create_local_dataframe(spark, records, "name string, returns string")


def add_commands(subparsers) -> None:
    """Register the serving commands on `subparsers`."""
    parser = add_command(subparsers, "search", search, "data_dir")
    parser.add_argument("--customer-id", type=int)
    for category in ("--transaction-type", "--payment-method", "--location"):
        parser.add_argument(category, help="in any case")
    parser.add_argument("--is-fraud", type=int)
    for bound in ("--min-amount", "--max-amount"):
        parser.add_argument(bound, type=float, help="included")
    parser.add_argument(
        "--text",
        help="part of the transaction id, merchant or customer id, in any case",
    )
    parser.add_argument(
        "--pattern", help="regular expression for the same three, which are lower-cased"
    )
    parser.add_argument("--page", type=int, default=1, help="default: %(default)s")
    parser.add_argument(
        "--per-page",
        type=int,
        default=paging.DEFAULT_PAGE_SIZE,
        help="default: %(default)s",
    )

    model_help = "name of a saved classifier; default: the best one"
    parser = add_command(subparsers, "predict", predict, "model_dir")
    parser.add_argument("body", help="the payment as a JSON object")
    parser.add_argument("--model", help=model_help)
    add_command(subparsers, "answer", answer, "requests", "model_dir")
    add_command(subparsers, "score", score, "data_dir", "model_dir").add_argument(
        "--model", help=model_help
    )

    add_command(subparsers, "overview", overview, "report_dir")
    add_command(subparsers, "charts", charts, "report_dir")
    parser = add_command(subparsers, "query", query, "data_dir")
    parser.add_argument(
        "name",
        choices=catalogue.get_queries_by_name(),
        metavar="name",
        help="see the command 'queries'",
    )
    add_command(subparsers, "queries", list_queries)
