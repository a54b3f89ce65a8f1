"""Command-line interface. Run ``python -m flowsieve <command>`` or ``spark-submit`` this file."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import FlowsieveError
from flowsieve.frames import aggregate
from flowsieve.models import KMeansSettings
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.kmeans import describe_models
from flowsieve.plans.evaluation import evaluate
from flowsieve.plans.fitting import retrain
from flowsieve.plans.ingest import ingest_files
from flowsieve.plans.reports import ReportStore
from flowsieve.plans.training import SWEEP_KS, TUNING_KS, settings_grid, train
from flowsieve.queries.catalogue import all_queries
from flowsieve.queries.tables import ACTIVE_MODEL_NAME, TrafficTables
from flowsieve.session import build_session
from flowsieve.sources.feeds import BATCH_BYTES, stream_live_feed
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.names import describe_fields, read_names
from flowsieve.sources.outputs import VersionedOutput, publish, read_output
from flowsieve.sources.spark_ml import export_models, read_pipeline_model
from flowsieve.streaming.verdicts import start_alerts

_PATHS = {
    "names": "the names file",
    "data": "a data file, a folder or a file pattern",
    "output": "the folder for what the job writes",
    "models": "a folder of saved models, such as <training output>/models",
    "tables": "a folder of traffic tables",
    "feed": "a folder in which Parquet files of live connections arrive",
    "source": "a k-means PipelineModel that Spark ML saved",
    "table": "a table that a job wrote, such as <training output>/profiles",
}


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sweep and tune k-means on raw files, and save the models."""
    grid = settings_grid(
        args.tune_k, max_iters=args.tune_max_iter, n_partitions=args.partitions
    )
    paths = args.names, args.data, args.output
    report_df = train(spark, *paths, args.k, grid, args.parallelism, args.partitions)
    return report_df.orderBy("k", "model_name")


def _run_evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a saved model with LDA and perceptrons."""
    inputs = args.names, args.data, args.models, args.model
    return evaluate(spark, *inputs, args.output, args.align).orderBy(
        "method", "split", "metric"
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw files into a typed table and quarantine invalid rows."""
    _, accepted_df, rejected_df = ingest_files(
        spark, args.names, args.data, args.output
    )
    outcomes_df = accepted_df.selectExpr("'accepted' as outcome").union(
        rejected_df.select("reason")
    )
    return aggregate(outcomes_df, ["outcome"], n_lines="count(*)").orderBy("outcome")


def _run_retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on historical and reviewed live traffic, and overwrite the model saved under k."""
    tables = TrafficTables(spark, args.tables)
    store = ModelStore(spark, args.models)
    feeds = tables.connections, tables.live, tables.reviews
    return (
        retrain(*feeds, store, KMeansSettings(args.k))
        .drop("centre")
        .orderBy("cluster_no")
    )


def _run_watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a live feed with a retrained model, and count alerts per sensor and hour."""
    classifier = Classifier.load(ModelStore(spark, args.models), args.model)
    layout = read_names(spark, args.names)
    stream_df = stream_live_feed(
        spark, args.feed, layout, maxBytesPerTrigger=args.batch_bytes
    )
    start_alerts(stream_df, classifier, args.output, args.every).awaitTermination()
    return read_output(spark, f"{args.output}/alerts").orderBy(
        "n_alerts", ascending=False
    )


def _import_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a saved Spark ML PipelineModel into the model store."""
    model = read_pipeline_model(spark, args.source, args.model)
    ModelStore(spark, args.models).save(model)
    return describe_models(spark, [model])


def _export_models(spark: SparkSession, args: Namespace) -> None:
    """Export all models and the unfitted pipeline in native Spark ML format."""
    models = ModelStore(spark, args.models).load_all()
    layout = read_names(spark, args.names)
    for path in export_models(spark, models, layout, args.output).values():
        print(path)


def _print_report(spark: SparkSession, args: Namespace) -> None:
    """Print the classes in every cluster of a model that 'train' wrote to --output."""
    for line in ReportStore(spark, args.output).lines(args.model):
        print(line)


def _describe_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the fields declared in a names file."""
    return describe_fields(spark, read_names(spark, args.names))


def _list_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the settings and size of saved models."""
    return describe_models(spark, ModelStore(spark, args.models).load_all())


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the queries shown by 'list'."""
    result_df = all_queries()[args.name](spark, args.tables)
    return publish(result_df, args.save_to) if args.save_to else result_df


def _show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a job's output table."""
    return read_output(spark, args.table)


def _list_superseded_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a table's older versions, which can be removed."""
    for folder in VersionedOutput(spark, args.table).superseded():
        print(folder)


def _sort_cluster_profiles(df: DataFrame) -> DataFrame:
    """Sort cluster profiles by model, split and cluster. Return other tables unchanged."""
    if "class_counts" not in df.columns:
        return df
    order = {"model_name": F.asc, "split": F.desc, "cluster_no": F.asc}
    return df.orderBy(
        *(sort_fn(name) for name, sort_fn in order.items() if name in df.columns)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "flowsieve", description="Cluster and score network connections."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *paths: str, model: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATHS[path]
            )
        if model:
            command.add_argument(
                "--model", default=ACTIVE_MODEL_NAME, help="a name such as best or 23"
            )
        command.add_argument(
            "--rows", type=int, default=1000, help="how many result rows to print"
        )
        command.add_argument(
            "--width", type=int, default=0, help="cut printed cells to this width"
        )
        command.set_defaults(run=handler)
        return command

    int_list_kwargs = {"type": int, "nargs": "+", "metavar": "N"}
    command = add_command("train", _run_train, "names", "data", "output")
    command.add_argument(
        "--k", **int_list_kwargs, default=SWEEP_KS, help="the sweep's cluster counts"
    )
    command.add_argument(
        "--tune-k", **int_list_kwargs, default=TUNING_KS, help="cluster counts to try"
    )
    command.add_argument(
        "--tune-max-iter",
        **int_list_kwargs,
        default=[20],
        help="iteration limits to try",
    )
    command.add_argument(
        "--parallelism", type=int, default=4, help="most models fitted at a time"
    )
    command.add_argument(
        "--partitions", type=int, help="of each fit; by default from the rows"
    )

    command = add_command(
        "evaluate", _run_evaluate, "names", "data", "models", "output", model=True
    )
    command.add_argument(
        "--align",
        choices=["majority", "index"],
        default="majority",
        help="read a cluster as its commonest training class, or its number as a class index",
    )

    add_command("ingest", _run_ingest, "names", "data", "output")
    command = add_command("retrain", _run_retrain, "tables", "models")
    command.add_argument(
        "--k", type=int, default=KMeansSettings.k, help="the number of clusters"
    )
    command = add_command(
        "watch", _run_watch, "names", "feed", "models", "output", model=True
    )
    command.add_argument(
        "--every", help="keep running, with an interval such as '5 minutes'"
    )
    command.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    add_command("export-models", _export_models, "names", "models", "output")
    add_command("report", _print_report, "output", model=True)
    add_command("import-model", _import_model, "source", "models", model=True)
    add_command("schema", _describe_schema, "names")
    add_command("models", _list_models, "models")
    add_command("show", _show_table, "table")
    add_command("superseded", _list_superseded_versions, "table")

    command = add_command("query", _run_query, "tables")
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--save-to", metavar="PATH", help="also store the whole result here"
    )
    subparsers.add_parser("list", help="Print the names and purposes of all queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(f"flowsieve {args.command}"), args)
        if result_df is not None:
            _sort_cluster_profiles(result_df).show(args.rows, truncate=args.width)
    except FlowsieveError as error:
        print(f"flowsieve: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
