"""Access to the traffic tables (one Parquet file or folder each) and common derived DataFrames."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.distances import EUCLIDEAN
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.labels import with_class
from flowsieve.operators.points import Points
from flowsieve.operators.splits import split_by_hash
from flowsieve.session import set_codegen_method_limit
from flowsieve.sources import storage
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.names import write_names
from flowsieve.sources.replay import write_replay_files

ACTIVE_MODEL_NAME = "23"


class TrafficTables:
    """Lazily loads the tables and models stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        set_codegen_method_limit(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.models = ModelStore(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path of a table, raising an error if it does not exist."""
        path = f"{self.folder}/{name}.parquet"
        storage.require_path(self.spark, path, f"the table {name}")
        return path

    def read(self, name: str) -> DataFrame:
        """Read a table by name without transforming it."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def connections(self) -> DataFrame:
        """Historical connections, labelled and unlabelled, one row per connection."""
        return self.read("connections")

    @cached_property
    def live(self) -> DataFrame:
        """Connections from the live feed. May contain duplicates."""
        return self.read("live_connections")

    @cached_property
    def reviews(self) -> DataFrame:
        """Analyst label reviews. May contain duplicates."""
        return self.read("label_reviews")

    @cached_property
    def layout(self) -> FeatureLayout:
        """The feature layout of the historical connections."""
        return FeatureLayout.of(self.connections)

    @cached_property
    def model(self) -> ClusterModel:
        """The active saved model."""
        return self.models.load(ACTIVE_MODEL_NAME)

    @cached_property
    def classifier(self) -> Classifier:
        """A classifier that maps the active model's clusters to classes using historical labels."""
        return Classifier.from_history(self.model, self.connections)

    @cached_property
    def euclidean_models(self) -> list[ClusterModel]:
        """The saved models that use the Euclidean distance."""
        saved_models = self.models.load_all()
        return [
            model
            for model in saved_models
            if model.settings.distance_measure == EUCLIDEAN
        ]

    @cached_property
    def classed(self) -> DataFrame:
        """Connections with a ``class_name``, including those with incomplete features."""
        return with_class(self.connections)

    @cached_property
    def complete(self) -> DataFrame:
        """Connections whose numeric features are all finite, labelled or not."""
        return self.connections.where(self.layout.is_complete())

    @cached_property
    def examples(self) -> DataFrame:
        """Complete connections with a ``class_name``, each assigned a deterministic ``split``."""
        return split_by_hash(with_class(self.complete))

    def points(self, df: DataFrame, *passthrough_cols: str) -> Points:
        """Encode rows as feature vectors using the saved models' shared preprocessing."""
        return Points.of(df, self.models.load_preprocessing(), passthrough_cols)

    @cached_property
    def names_lines(self) -> list[str]:
        """The lines of the archived names file."""
        names_table = storage.read_small_table(self.spark, self.path("feature_names"))
        return names_table.sort_by("line_no")["line_text"].to_pylist()

    def lay_out_names(self, folder: str) -> str:
        """Write the archived names file into ``folder`` and return its path."""
        path = f"{folder}/names.txt"
        write_names(self.spark, path, self.names_lines)
        return path

    def lay_out_files(self, folder: str) -> tuple[str, str]:
        """Write the archived names file and data files into ``folder`` and return their paths."""
        return self.lay_out_names(folder), write_replay_files(
            self.read("connection_lines"), folder
        )
