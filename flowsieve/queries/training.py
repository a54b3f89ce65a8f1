"""Fitting, tuning, refining and saving k-means models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import run_concurrently
from flowsieve.functions.draws import SEED
from flowsieve.layout import FeatureLayout
from flowsieve.models import KMeansSettings
from flowsieve.operators import kmeans
from flowsieve.operators.assignment import assign_to_clusters, assign_rows
from flowsieve.operators.features import fit_preprocessing
from flowsieve.operators.hierarchy import describe_hierarchy, fit_hierarchy
from flowsieve.operators.labels import with_class, with_class_index
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import update_centres_once
from flowsieve.operators.splits import hold_out_validation, split_by_hash
from flowsieve.plans import fitting, refinement, training
from flowsieve.plans.backtest import backtest_weekly
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder, new_run_folder
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import publish
from flowsieve.sources.spark_ml import export_models, score_with_export

_FIT_DETAILS = ("seed", "init_mode", "init_steps", "n_partitions", "solver")


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_output_folder(spark, "models"))


def train_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full training job on the raw files and return one row per saved model."""
    output_folder = new_output_folder(spark, "training")
    names_path, data_path = TrafficTables(spark, sf_dir).lay_out_files(output_folder)
    return training.train(spark, names_path, data_path, output_folder)


def kmeans_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and score k-means for 2, 23, 100 and 150 clusters."""
    tables = TrafficTables(spark, sf_dir)
    prepared_data = training.prepare(tables.examples, tables.layout)
    report_df = training.sweep(prepared_data, new_output_folder(spark, "sweep"))
    return report_df.select(
        "k", "n_train", "n_test", "centres", "train_cost", "test_silhouette"
    )


def tune_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search distance measure and k by validation silhouette; refit and save the best."""
    tables = TrafficTables(spark, sf_dir)
    tuning = training.tune(
        tables.examples, tables.layout, new_output_folder(spark, "tuning")
    )
    return tuning.trials.select(
        "distance_measure",
        "k",
        "n_train",
        "n_validation",
        "centres",
        "silhouette",
        "is_best",
    )


def fit_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=23) on all complete connections, ignoring labels; return their assignments."""
    tables = TrafficTables(spark, sf_dir)
    preprocessing = fit_preprocessing(tables.complete, tables.layout)
    points = Points.of(tables.complete, preprocessing, ["conn_id"])
    model = kmeans.fit_kmeans(points, KMeansSettings())
    return assign_to_clusters(points, model).selectExpr(
        "conn_id", "cluster_no", "cost as sq_distance"
    )


def fit_kmeans_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with cosine distance and return one row per centre."""
    tables = TrafficTables(spark, sf_dir)
    preprocessing = fit_preprocessing(tables.complete, tables.layout)
    return fitting.fit_cosine_kmeans(Points.of(tables.complete, preprocessing))


def kmeans_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with five seeds, save the lowest-cost model and return one row per seed."""
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(tables.complete)
    return fitting.fit_with_restarts(
        points, range(SEED, SEED + 5), _create_model_store(spark)
    )


def fit_reduced_score_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means on a 10% sample of the connections and evaluate each centre on the full set."""
    tables = TrafficTables(spark, sf_dir)
    return fitting.fit_on_sample(tables.points(tables.complete, "conn_id"))


def centre_update_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved centre's new position and shift after one iteration on current data."""
    tables = TrafficTables(spark, sf_dir)
    return update_centres_once(tables.points(tables.complete), tables.model)


def refine_saved_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start a new model from the saved one and fit it to convergence on current data."""
    tables = TrafficTables(spark, sf_dir)
    return refinement.refine_model(
        tables.points(tables.complete), tables.model, _create_model_store(spark)
    )


def tune_iteration_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each Euclidean model's validation silhouette after 5, 10 and 20 more iterations."""
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(hold_out_validation(split_by_hash(tables.complete)), "split")
    return refinement.compare_iteration_limits(points, tables.euclidean_models)


def retrain_after_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit and relabel the clusters on historical connections plus reviewed live traffic."""
    tables = TrafficTables(spark, sf_dir)
    return fitting.retrain(
        tables.connections, tables.live, tables.reviews, _create_model_store(spark)
    )


def model_save_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model and return each connection's cluster before and after a save/load round trip."""
    tables = TrafficTables(spark, sf_dir)
    store = _create_model_store(spark)
    fitted_model = fitting.fit_and_save(
        tables.examples, tables.layout, KMeansSettings(k=2), store
    )
    labelled_df = tables.classed.where(store.load_recipe().is_complete())
    # Pass the raw features through so that both models are applied in a single pass.
    passthrough_cols = ["conn_id", "class_name"]
    before_df = assign_rows(
        labelled_df, fitted_model, [*passthrough_cols, *tables.layout.names]
    ).withColumnsRenamed({"cluster_no": "cluster_before", "cost": "distance_before"})
    loaded_model = store.load(fitted_model.name)
    after_df = assign_rows(
        before_df,
        loaded_model,
        [*passthrough_cols, "cluster_before", "distance_before"],
    )
    return with_class_index(
        after_df, store.table(fitted_model.name, "class_dictionary")
    ).selectExpr(
        "conn_id",
        "class_index",
        "cluster_before",
        "distance_before",
        "cluster_no as cluster_after",
        "cost as distance_after",
    )


def reproduce_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a 100-partition fit with a refit from its saved settings on repartitioned files."""
    tables = TrafficTables(spark, sf_dir)
    store = _create_model_store(spark)
    points = tables.points(tables.complete)
    original_model = kmeans.fit_kmeans(
        points, KMeansSettings(n_partitions=100), "original"
    )
    store.save(original_model)
    repartitioned_df = tables.complete.repartition(8, F.xxhash64("conn_id"))
    rewritten_df = publish(repartitioned_df, new_run_folder(spark, "rewritten"))
    replay_model = fitting.refit_from_saved_settings(
        rewritten_df, store, original_model.name, "replay"
    )
    runs_df = fitting.describe_fit(points, original_model).union(
        fitting.describe_fit(tables.points(rewritten_df), replay_model)
    )
    return runs_df.selectExpr(
        "model_name as run_name",
        *("k", "distance_measure", "max_iter", "tol", *_FIT_DETAILS),
        *("n_rows", "centres", "cost"),
    )


def export_portable_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every saved model in Spark ML format and score live traffic with the exports."""
    tables = TrafficTables(spark, sf_dir)
    layout = FeatureLayout.of(tables.live)
    folder = new_output_folder(spark, "exports")
    export_paths = export_models(spark, tables.models.load_all(), layout, folder)
    live_df = tables.live.where(layout.is_complete())

    def score_with_model(model_name: str) -> DataFrame:
        scored_df = score_with_export(live_df, export_paths[model_name], ["conn_id"])
        return scored_df.select(F.lit(model_name).alias("model_name"), "*")

    scored_dfs = run_concurrently(
        spark, [partial(score_with_model, name) for name in export_paths]
    )
    return reduce(DataFrame.union, scored_dfs).distinct()


def backtest_weekly_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest weekly refits: train each Monday on earlier data and evaluate on the week ahead."""
    tables = TrafficTables(spark, sf_dir)
    return backtest_weekly(with_class(tables.complete), tables.layout)


def cluster_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a divisive cluster hierarchy with 23 leaves and return one row per node."""
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(tables.complete)
    return describe_hierarchy(points, fit_hierarchy(points))


def saved_model_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the settings and the actual centre and slot counts of every saved model."""
    models = TrafficTables(spark, sf_dir).models.load_all()
    return kmeans.describe_models(spark, models).drop(*_FIT_DETAILS)
