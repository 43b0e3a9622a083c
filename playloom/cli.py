"""Run one job from an input folder to an output folder, and show the first rows of its result."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playloom.operators.factors import FactorModels
from playloom.operators.runs import FILTERED, FULL
from playloom.plans import (
    experiments,
    incremental,
    ingest,
    inspection,
    recommender,
    reports,
    serving,
    unplayed,
)
from playloom.plans.study import run_study
from playloom.session import build_session
from playloom.sources import tables
from playloom.sources.csv_files import stream_lines
from playloom.sources.store import Store
from playloom.sources.views import register_views
from playloom.streaming import activity, models
from playloom.streaming.ingest import (
    maintain_clean_log,
    start_csv_ingest,
    monitor_quality,
)
from playloom.streaming.live import AVAILABLE_NOW, LiveTable, Trigger


@dataclass(frozen=True)
class JobContext:
    """Job inputs built from the command-line arguments. Input tables are read lazily, on access."""

    spark: SparkSession
    input: str
    store: Store
    trigger: Trigger
    statement: str

    @property
    def log(self) -> DataFrame:
        log = tables.read_with_inferred_schema(self.spark, self.input, "interactions")
        tables.require_schema(log, "interactions")
        return log

    @property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.input)

    @property
    def stream(self) -> DataFrame:
        return tables.stream_feed(self.spark, self.input)

    @property
    def runs(self) -> DataFrame:
        return tables.read_runs(self.spark, self.input)

    @property
    def models(self) -> FactorModels:
        return tables.read_models(self.spark, self.input)

    def answer(self) -> DataFrame:
        """Run the SQL statement against the tables that an earlier job wrote to the input directory."""
        register_views(self.spark, self.input)
        return self.spark.sql(self.statement)


JOBS: dict[str, Callable[[JobContext], DataFrame | LiveTable]] = {
    # Jobs that read a directory of CSV exports.
    "inspect-csv": lambda ctx: inspection.inspect_csv_folder(
        ctx.spark, ctx.input, ctx.store.folder
    ),
    "load-csv": lambda ctx: ingest.load_csv(ctx.input, ctx.store).rows,
    "clean-csv": lambda ctx: ingest.clean_csv_exports(
        ctx.spark, ctx.input, ctx.store.folder
    ),
    "study": lambda ctx: run_study(ctx.spark, ctx.input, ctx.store.folder),
    "stream-csv": lambda ctx: start_csv_ingest(
        stream_lines(ctx.spark, ctx.input), ctx.store, ctx.trigger
    ),
    # Jobs that read a directory of input tables.
    "clean": lambda ctx: ingest.publish_clean_log(ctx.log, ctx.store),
    "quality": lambda ctx: reports.publish_quality_report(ctx.log, ctx.store),
    "engagement": lambda ctx: reports.publish_engagement_report(ctx.log, ctx.store),
    "tune": lambda ctx: experiments.search_grid(ctx.log, ctx.store),
    "compare": lambda ctx: experiments.compare_populations(ctx.log, ctx.store),
    "cross-validate": lambda ctx: experiments.cross_validate(ctx.log, ctx.store),
    "recommend-all": lambda ctx: recommender.build_recommender(
        ctx.log, FULL, ctx.store
    ),
    "recommend-active": lambda ctx: recommender.build_recommender(
        ctx.log, FILTERED, ctx.store
    ),
    "retrain": lambda ctx: recommender.retrain_with_feed(ctx.log, ctx.feed, ctx.store),
    "predict-unplayed": lambda ctx: unplayed.predict_unplayed(ctx.log, ctx.store),
    "serve": lambda ctx: serving.serve_best_models(ctx.runs, ctx.models, ctx.store),
    "export": lambda ctx: serving.export_recommendations(ctx.models, ctx.store),
    "merge-feed": lambda ctx: incremental.merge_into_clean_log(
        ctx.log, ctx.feed, ctx.store
    ),
    "refresh-metrics": lambda ctx: incremental.refresh_game_metrics(
        ctx.log, ctx.feed, ctx.store
    ),
    "extend-indices": lambda ctx: incremental.extend_mappings(
        ctx.log, ctx.feed, ctx.store
    ),
    "stream-clean": lambda ctx: maintain_clean_log(ctx.stream, ctx.store, ctx.trigger),
    "stream-quality": lambda ctx: monitor_quality(ctx.stream, ctx.store, ctx.trigger),
    "stream-daily": lambda ctx: activity.maintain_daily_activity(
        ctx.stream, ctx.store, ctx.trigger
    ),
    "stream-top": lambda ctx: activity.maintain_top_games(
        ctx.stream, ctx.store, ctx.trigger
    ),
    "stream-active": lambda ctx: activity.maintain_newly_active_users(
        ctx.log, ctx.stream, ctx.store, ctx.trigger
    ),
    "stream-outcomes": lambda ctx: activity.maintain_purchase_outcomes(
        ctx.stream, ctx.store, ctx.trigger
    ),
    "stream-errors": lambda ctx: models.track_model_errors(
        ctx.stream, ctx.models, ctx.store, ctx.trigger
    ),
    "stream-refresh": lambda ctx: models.maintain_best_model(
        ctx.log, ctx.stream, ctx.runs, ctx.models, ctx.store, ctx.trigger
    ),
    # Reads the output directory of another job.
    "sql": lambda ctx: ctx.store.publish("answer", ctx.answer()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playloom", description=__doc__)
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help=f"one of: {', '.join(JOBS)}"
    )
    parser.add_argument("input", help="folder of CSV exports or of input tables")
    parser.add_argument("output", help="folder that receives the job's tables")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as every '5 minutes'",
    )
    parser.add_argument(
        "--statement",
        default="SHOW VIEWS",
        help="what the sql job asks; by default, its tables",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("playloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    ctx = JobContext(
        spark, args.input, Store(spark, args.output), trigger, args.statement
    )
    result = JOBS[args.job](ctx)
    (result.result() if isinstance(result, LiveTable) else result).show(truncate=60)
