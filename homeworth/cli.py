"""Command line: ``python -m homeworth COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from homeworth.functions.columns import as_column
from homeworth.ml.experiments import Experiment
from homeworth.ml.learners import PREDICTED, PRESETS
from homeworth.ml.tuning import FULL_GRIDS, best_of, tune_experiment
from homeworth.operators.accuracy import format_metrics
from homeworth.operators.splitting import SEED, holdout_condition
from homeworth.operators.vicinity import Location
from homeworth.plans import ingestion, modelling, preparation, studies
from homeworth.plans.error_geography import SLICES
from homeworth.plans.registry import get_reports
from homeworth.session import build_session
from homeworth.sources.archives import REGISTER_MEMBER, read_address_archives
from homeworth.sources.catalog import DATASETS, load_catalog
from homeworth.sources.delimited import publish_csv, read_csv
from homeworth.sources.extracts import ingest_extracts
from homeworth.sources.scratch import clear_scratch, materialize
from homeworth.sources.tables import nan_to_null, read_table
from homeworth.sources.versioned import publish_table, list_versions
from homeworth.streaming import jobs
from homeworth.streaming.runner import FileStream

Arguments = argparse.Namespace


def _load_input_tables(
    spark: SparkSession, args: Arguments, *tables: str
) -> list[DataFrame]:
    if not args.raw:
        return [read_table(spark, args.input, name) for name in tables]
    folders = {dataset.table: name for name, dataset in DATASETS.items()}
    # The jobs read their inputs several times, and text is slow to parse.
    return [
        materialize(raw)
        for raw in load_catalog(
            spark, args.input, [folders[name] for name in tables]
        ).values()
    ]


def _read_input_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """The table at ``--input``; of another command's output, its current version."""
    path = max(list_versions(spark, args.input), default=args.input)
    return nan_to_null(
        read_csv(spark, path, multiLine=args.multi_line)
        if args.csv
        else spark.read.parquet(path)
    )


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn a tree of raw semicolon-separated files into a data folder."""
    aliases = json.loads(args.aliases)
    options = json.loads(args.csv_options)
    catalog = load_catalog(
        spark, args.input, aliases=aliases, number_rows=args.number_rows, **options
    )
    return ingestion.store_catalog(spark, catalog, args.output)


def load_addresses(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the street register, from a folder of ZIP archives, to a data folder."""
    read_address_archives(spark, args.input, args.member).write.parquet(
        f"{args.output}/addresses.parquet"
    )
    return read_table(spark, args.output, "addresses")


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store quarterly extracts as one typed table with working column names."""
    return ingest_extracts(spark, args.input, args.output)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge one delivery of listings into the table of each advert's last row."""
    table = ingestion.AdvertTable(spark, args.output)
    table.merge(nan_to_null(spark.read.parquet(args.input)))
    return table.publish_repeats()


def prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the train and test tables, with reports on what was dropped."""
    tables = _load_input_tables(spark, args, "listings", "zones", "census_sections")
    prepared = preparation.Preparation(
        *tables, holdout_condition(args.test_share, args.seed)
    )
    prepared.publish_train(args.output)
    prepared.publish_test(args.output)
    return prepared.funnel()


def prepare_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Prepare later listings with what an earlier preparation learned, ready for scoring."""
    tables = _load_input_tables(spark, args, "listings", "zones", "census_sections")
    return publish_table(
        preparation.prepare_new_listings(*tables, args.prepared), args.output
    )


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export all listings, cleaned, as one CSV table for dashboards."""
    listings, zones = _load_input_tables(spark, args, "listings", "zones")
    return preparation.publish_clean_listings(
        listings, zones, args.output, args.profile, args.histograms
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit models, export them as experiments and record them in the ledgers."""
    choices = args.target, args.models, args.test_share, args.seed
    return format_metrics(
        modelling.train_and_log_models(spark, args.input, args.output, *choices)
    )


def study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split, prepare, fit a forest, value the held-out homes and report the accuracy, all in one run."""
    tables = _load_input_tables(spark, args, "listings", "zones", "census_sections")
    return studies.value_market(
        *tables, args.output, args.test_share, args.seed, args.level, args.slices
    )


def record(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record the logged predictions of a data folder in the ledgers."""
    return format_metrics(
        ingestion.record_logged_runs(
            read_table(spark, args.input, "valuations"), args.output
        )
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Value a table with a saved model."""
    scored = modelling.score_table(
        args.experiment, _read_input_table(spark, args), args.output, args.tuned
    )
    return scored.select(PREDICTED, *map(as_column, scored.drop(PREDICTED).columns))


def tune(spark: SparkSession, args: Arguments) -> None:
    """Search a grid of settings around a saved model, and store the results with it."""
    grid = FULL_GRIDS.get(args.grid) or json.loads(args.grid)
    candidates = tune_experiment(
        Experiment(spark, args.experiment), grid, stepwise=args.stepwise
    )
    print(json.dumps(asdict(best_of(candidates))))


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one named report on a data folder and publish its table."""
    job = get_reports()[args.name]
    options = json.loads(args.options)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    if options.get("centre"):
        options["centre"] = Location(**options["centre"])
    write = publish_csv if args.csv else publish_table
    return write(job(spark, args.input, **options), f"{args.output}/{args.name}")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current as Parquet files arrive."""
    arrivals = FileStream(spark, args.input, args.output, interval=args.interval)
    if (args.job == "zones" and not args.zones) or (
        args.job == "scores" and not args.experiment
    ):
        raise SystemExit("The zones job needs --zones, and the scores job --experiment")
    starters = {
        "adverts": lambda: jobs.track_latest_listings(arrivals),
        "zones": lambda: jobs.track_zone_prices(
            arrivals, spark.read.parquet(args.zones)
        ),
        "accuracy": lambda: jobs.track_run_accuracy(arrivals),
        "scores": lambda: jobs.score_new_listings(
            arrivals, args.experiment, args.from_period
        ),
    }
    starters[args.job]().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "homeworth", description="Property valuation and spatial analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action, folders: Sequence[str] = ("--input", "--output")
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(folder, required=True, metavar="FOLDER")
        return added

    loading = command(load)
    loading.add_argument(
        "--aliases",
        default="{}",
        help="other header names and the declared ones, as JSON",
    )
    loading.add_argument(
        "--csv-options",
        default="{}",
        help='for the CSV reader, such as {"nullValue": "NA"}',
    )
    loading.add_argument(
        "--number-rows",
        action="store_true",
        help="take row_id from the order of files and lines",
    )
    for plain in (ingest, merge, record):
        command(plain)
    command(load_addresses).add_argument(
        "--member", default=REGISTER_MEMBER, help="the CSV file in each archive"
    )

    preparing = command(prepare)
    preparing_new = command(prepare_new, ["--input", "--prepared", "--output"])
    cleaning = command(clean)
    studying = command(study)
    for added in (preparing, preparing_new, cleaning, studying):
        added.add_argument(
            "--raw",
            action="store_true",
            help="the input is a raw tree, not a data folder",
        )
    cleaning.add_argument(
        "--profile", action="store_true", help="also profile every column"
    )
    cleaning.add_argument(
        "--histograms", action="store_true", help="also write distribution tables"
    )

    training = command(train)
    training.add_argument("--target", choices=preparation.TARGETS, default="unitprice")
    regressors = [name for name in PRESETS if name != "classifier"]
    training.add_argument(
        "--models", nargs="+", choices=regressors, default=["tree", "forest", "boost"]
    )
    for added, share in ((preparing, None), (training, None), (studying, 0.2)):
        added.add_argument(
            "--test-share",
            type=float,
            default=share,
            help="hold out this share of rows at random",
        )
        added.add_argument("--seed", type=int, default=SEED, help="of the random split")
    studying.add_argument(
        "--level", type=float, default=0.95, help="of the error interval"
    )
    studying.add_argument(
        "--slices",
        type=json.loads,
        default=SLICES,
        help='such as [["price", 0, 200000]]',
    )

    scoring = command(score, ["--experiment", "--input", "--output"])
    scoring.add_argument(
        "--csv", action="store_true", help="the input is CSV, not Parquet"
    )
    scoring.add_argument(
        "--multi-line", action="store_true", help="CSV values may hold line breaks"
    )
    scoring.add_argument(
        "--tuned",
        action="store_true",
        help="use the best model of the latest grid search",
    )
    tuning = command(tune, ["--experiment"])
    tuning.add_argument(
        "--grid",
        required=True,
        help=f"one of {list(FULL_GRIDS)}, or JSON lists by setting",
    )
    tuning.add_argument(
        "--stepwise",
        action="store_true",
        help="search one setting at a time, not every combination",
    )

    reporting = command(report)
    reporting.add_argument(
        "name", choices=list(get_reports()), metavar="NAME", help="one of: %(choices)s"
    )
    reporting.add_argument(
        "--options", default="{}", help="the report's keyword arguments, as JSON"
    )
    reporting.add_argument("--csv", action="store_true", help="write CSV, not Parquet")

    streaming = command(stream)
    streaming.add_argument("job", choices=["adverts", "zones", "accuracy", "scores"])
    streaming.add_argument(
        "--interval",
        help="keep running, looking for files this often, such as '1 minute'",
    )
    streaming.add_argument("--zones", help="the zones table, for the zones job")
    streaming.add_argument("--experiment", help="the saved model, for the scores job")
    streaming.add_argument(
        "--from-period",
        type=int,
        default=0,
        help="the first quarter to score, as YYYYMM",
    )
    return parser


def _run_command(spark: SparkSession, args: Arguments) -> None:
    result = args.action(spark, args)
    if result is not None:
        result.select(*map(as_column, result.columns[:10])).show(10)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command in an existing session."""
    _run_command(spark, _build_parser().parse_args(argv))


def main() -> None:
    args = _build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        _run_command(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()
