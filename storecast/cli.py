"""Command-line interface with one subcommand per common job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storecast.forecasters import FORECASTERS, Network, load_model
from storecast.jobs.deliveries import LoadedDelivery, forecast_deliveries
from storecast.jobs.ingest import (
    DeliveryLoad,
    extract_features_from_folder,
    ingest_folder,
)
from storecast.jobs.reports import report_saved_model
from storecast.jobs.training import continue_network_fit, start_network_fit
from storecast.operators.cleaning import filter_trading_rows
from storecast.plans import (
    all_queries,
    chains,
    features,
    forecasts,
    reports,
    selection,
    series,
)
from storecast.session import build_session
from storecast.sources.deliveries import get_delivery_id
from storecast.sources.stored import StoredTable
from storecast.sources.tables import read_table


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load delivered CSV files into typed tables and quarantine invalid records."""
    return ingest_folder(spark, args.data, args.out)


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a feature table from the CSV files in a folder or its subfolders."""
    return extract_features_from_folder(spark, args.data, args.out)


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """For each delivery, train on train.csv, predict on test.csv and write a submission."""
    return forecast_deliveries(DeliveryLoad.of_folder(spark, args.data, args.out))


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert one folder of CSV files into a data folder for the actions that read Parquet."""
    rejections_df = ingest_folder(spark, args.data, args.out)
    LoadedDelivery(spark, args.out, get_delivery_id(spark, args.data)).export(args.out)
    return rejections_df


def featurize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and write the feature table from the Parquet sales history."""
    return features.build_feature_table(spark, args.data, args.out)


def batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write training batches incrementally, skipping stores that are already saved."""
    if args.rebuild:
        return series.build_training_batches(spark, args.data, args.out, rebuild=True)
    return series.resume_training_batches(spark, args.data, args.out)


def visualize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the daily sales report, overall and per weekday."""
    return reports.sales_report(spark, args.data, args.out)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report daily sales, model predictions and errors: overall, per weekday and for one store."""
    if args.saved is None:
        return reports.prediction_report(spark, args.data, args.out)
    trading_df = filter_trading_rows(read_table(spark, args.data, "store_days"))
    return report_saved_model(trading_df, args.saved, args.out)


def predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast all requests and write the submission, training on the full history by default."""
    if args.best:
        return selection.best_model_forecast(spark, args.data, args.out)
    if args.chain:
        return chains.saved_chain_forecast(spark, args.data, args.out)
    if args.model is None:
        return forecasts.forecast_future(spark, args.data, args.out)
    return forecasts.forecast_future_trained(
        spark, args.data, args.out, FORECASTERS[args.model]()
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest forecasters over rolling cutoffs."""
    return selection.rolling_backtest(
        spark, args.data, [FORECASTERS[m]() for m in args.models]
    )


def select_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune hyperparameters for five model families, saving trial logs and a leaderboard."""
    job = (
        selection.model_selection_resume
        if args.resume
        else selection.model_selection_run
    )
    return job(spark, args.data, args.out)


def train_best(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refit and save the best model from the model selection run in the output folder."""
    return selection.train_best_model(spark, args.data, args.out)


def score_best(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the best model saved in the output folder on historical sales, per store."""
    scores_df = selection.best_model_scores(spark, args.data, args.out)
    return StoredTable(spark, f"{args.out}/best_model_scores").replace(scores_df)


def add_experts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the best model separately per store and add the expert group to the leaderboard."""
    return selection.winning_expert_group(spark, args.data, args.out)


def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Select a chain of pipeline stages by cross-validation, save it and write its submission."""
    return chains.tuned_chain_forecast(spark, args.data, args.out)


def train_network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a neural network with early stopping, checkpointing after every epoch."""
    history_df = read_table(spark, args.data, "store_days")
    if args.resume:
        return continue_network_fit(history_df, args.out, args.epochs).losses().dropna()
    stores_df = read_table(spark, args.data, "stores")
    model = load_model(spark, args.saved) if args.saved else None
    training_run = start_network_fit(
        Network(), history_df, stores_df, args.out, args.epochs, model
    )
    return training_run.losses().dropna()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined batch or streaming query and save the result under the query's name."""
    query_fn = all_queries()[args.name]
    has_output = "out_dir" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, args.data, args.out)
        if has_output
        else query_fn(spark, args.data)
    )
    return StoredTable(spark, f"{args.out}/{args.name}").replace(result_df)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in `args.run`."""
    parser = argparse.ArgumentParser(
        "storecast", description="Store-sales forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="action")

    def add_command(
        name: str, handler, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("data", help="the folder that holds the input")
        if has_output:
            subparser.add_argument("out", help="the folder to write to")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", ingest)
    add_command("extract", extract)
    add_command("forecast", forecast)
    add_command("convert", convert)
    add_command("features", featurize)
    add_command("batches", batch).add_argument(
        "--rebuild", action="store_true", help="replace all batches"
    )
    add_command("visualize", visualize)
    add_command("report", report).add_argument(
        "--saved", metavar="path", help="a saved model, instead of the weekday baseline"
    )
    source = add_command("predict", predict).add_mutually_exclusive_group()
    source.add_argument(
        "--best", action="store_true", help="use the winner that trainbest saved"
    )
    source.add_argument(
        "--chain", action="store_true", help="use the chain that tune saved"
    )
    source.add_argument(
        "--model",
        choices=FORECASTERS,
        help="train and save this instead of the weekday baseline",
    )
    add_command("eval", evaluate, has_output=False).add_argument(
        "--models",
        nargs="+",
        choices=FORECASTERS,
        default=["naive_weekday", "naive_week"],
    )
    add_command("modelselection", select_model).add_argument(
        "--resume",
        action="store_true",
        help="skip the families on the saved leaderboard",
    )
    add_command("trainbest", train_best)
    add_command("scorebest", score_best)
    add_command("experts", add_experts)
    add_command("tune", tune)
    network_parser = add_command("trainnet", train_network)
    network_parser.add_argument("--epochs", type=int, help="pause after so many epochs")
    init_group = network_parser.add_mutually_exclusive_group()
    init_group.add_argument(
        "--resume", action="store_true", help="continue the output folder's fit"
    )
    init_group.add_argument(
        "--saved", metavar="path", help="start from this saved network's weights"
    )
    add_command("query", query).add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storecast").setLevel(logging.INFO)
    args.run(build_session(), args).show(truncate=40)
