"""Cluster network connections on Spark and measure how well the clusters detect attacks."""

from flowsieve.errors import FlowsieveError
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, KMeansSettings
from flowsieve.operators.assignment import assign_rows
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.kmeans import fit_kmeans
from flowsieve.operators.labels import with_class
from flowsieve.operators.splits import split_by_hash
from flowsieve.plans.evaluation import evaluate, evaluate_model
from flowsieve.plans.ingest import ingest_files
from flowsieve.session import build_session
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import read_output

__version__ = "0.1.0"

__all__ = [
    "Classifier",
    "ClusterModel",
    "FeatureLayout",
    "FlowsieveError",
    "KMeansSettings",
    "ModelStore",
    "assign_rows",
    "build_session",
    "evaluate",
    "evaluate_model",
    "fit_kmeans",
    "ingest_files",
    "read_output",
    "split_by_hash",
    "with_class",
]
