"""Persist models as plain Parquet tables that any engine can read.

A model set consists of three tables in one folder: ``model_slots`` (the preprocessing),
``saved_models`` (the settings) and ``model_centres``. A store holds either a model set in its root
folder, or one versioned subfolder per name with that model's tables and any additional artifacts.
Saving under an existing name replaces the previous model only once the new one is fully written.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flowsieve.errors import ModelError
from flowsieve.frames import to_arrow_table
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, KMeansSettings, Preprocessing, Slot
from flowsieve.sources import storage
from flowsieve.sources.outputs import VersionedOutput

SLOTS_TABLE = "model_slots"
SETTINGS_TABLE = "saved_models"
CENTRES_TABLE = "model_centres"
RECIPE_TABLE = "recipe"

_SCHEMAS = {
    SLOTS_TABLE: "slot bigint, feature string, category string, std_dev double",
    SETTINGS_TABLE: (
        "model_name string, k int, distance_measure string, max_iter int, tol double, "
        "seed bigint, init_mode string, solver string, init_steps int, n_partitions int"
    ),
    CENTRES_TABLE: "model_name string, cluster_no bigint, centre array<double>",
    RECIPE_TABLE: "field_no int, feature string, is_numeric boolean",
}
_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

Tables = Mapping[str, DataFrame | DataFrameWriter | pa.Table]


def _build_table(name: str, rows: Iterable[Sequence]) -> dict[str, pa.Table]:
    return {name: to_arrow_table(rows, _SCHEMAS[name])}


class ModelStore:
    """Saves and loads models, fitted preprocessing and preprocessing recipes by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def save(
        self, model: ClusterModel, tables: Tables | None = None, **metadata
    ) -> None:
        """Save a model with its preprocessing, its settings and any additional tables."""
        settings = _build_table(
            SETTINGS_TABLE, [(model.name, *astuple(model.settings))]
        )
        centres = _build_table(
            CENTRES_TABLE,
            [(model.name, *centre) for centre in enumerate(model.centres)],
        )
        tables = {**settings, **centres, **(tables or {})}
        self.save_preprocessing(model.name, model.preprocessing, tables, **metadata)

    def save_preprocessing(
        self,
        name: str,
        preprocessing: Preprocessing,
        tables: Tables | None = None,
        **metadata,
    ) -> None:
        """Save fitted preprocessing without a clustering model."""
        slots = _build_table(
            SLOTS_TABLE, [(i, *slot) for i, slot in enumerate(preprocessing.slots)]
        )
        self.save_tables(name, {**slots, **(tables or {})}, **metadata)

    def save_recipe(self, layout: FeatureLayout) -> None:
        """Save the recipe (the feature layout) so another job can fit its own preprocessing."""
        rows = [
            (i, name, name in layout.numeric) for i, name in enumerate(layout.names)
        ]
        self.save_tables(RECIPE_TABLE, _build_table(RECIPE_TABLE, rows))

    def save_tables(self, name: str, tables: Tables, **metadata) -> None:
        """Atomically save a group of tables under one name."""
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ModelError(
                f"{name!r} cannot name a folder; use letters, digits and '._-'."
            )
        output = self._output(name)
        with output.next_version(**metadata) as version:
            for table_name, table in tables.items():
                path = f"{output.path_of(version)}/{table_name}.parquet"
                if isinstance(table, pa.Table):
                    storage.write_small_table(self.spark, table, path)
                else:
                    (table.write if isinstance(table, DataFrame) else table).parquet(
                        path
                    )

    def load(self, name: str) -> ClusterModel:
        """Load the model saved under ``name``."""
        models = self._load_models(self._location(name, SETTINGS_TABLE), name)
        if not models:
            raise self._unknown(name)
        return models[0]

    def load_all(self) -> list[ClusterModel]:
        """Load all models in the store, sorted by name."""
        models = [
            model
            for location in self._locations()
            for model in self._load_models(location)
        ]
        models_by_name = {model.name: model for model in models}
        return [models_by_name[name] for name in sorted(models_by_name)]

    def load_preprocessing(self, name: str | None = None) -> Preprocessing:
        """Load the preprocessing saved under ``name``, or from the root folder by default."""
        return self._load_slots(
            self.folder if name is None else self._location(name, SLOTS_TABLE)
        )

    def load_recipe(self) -> FeatureLayout | None:
        """Load the saved feature layout, or return ``None`` if there is none."""
        location = self._subfolder(RECIPE_TABLE)
        if location is None:
            return None
        rows = self._read(location, RECIPE_TABLE).sort_by("field_no").to_pylist()
        return FeatureLayout(
            names=tuple(row["feature"] for row in rows),
            numeric=tuple(row["feature"] for row in rows if row["is_numeric"]),
        )

    def table(self, name: str, table_name: str) -> DataFrame:
        """Read a table that was saved under ``name``."""
        return self.spark.read.parquet(
            self._path(self._location(name, table_name), table_name)
        )

    def as_saved(self, name: str) -> "ModelStore":
        """Return a store pinned to the current version of ``name``, unaffected by later saves."""
        return ModelStore(self.spark, self._location(name, SLOTS_TABLE))

    def note(self, name: str, key: str):
        """Return the metadata value for ``key`` from the latest version of ``name``, if any."""
        return self._output(name).note(key)

    def names(self) -> list[str]:
        """Return the sorted names of all saved models."""
        tables = [
            self._read(location, SETTINGS_TABLE) for location in self._locations()
        ]
        return sorted(
            {name for table in tables for name in table["model_name"].to_pylist()}
        )

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.folder}/{name}")

    def _subfolder(self, name: str) -> str | None:
        commit = (
            self._output(name).latest()
            if _FOLDER_NAME_PATTERN.fullmatch(name)
            else None
        )
        return self._output(name).path_of(commit) if commit else None

    def _locations(self) -> list[str]:
        """List the folders that contain models, with the root before the versioned subfolders."""
        entries = storage.list_names(self.spark, self.folder)
        subfolders = [
            self._subfolder(name) for name in entries if not name.endswith(".parquet")
        ]
        return [
            path
            for path in (self.folder, *subfolders)
            if path and self._has(path, SETTINGS_TABLE)
        ]

    def _location(self, name: str, table_name: str) -> str:
        location = self._subfolder(name)
        if location is None and not self._has(self.folder, table_name):
            raise self._unknown(name)
        return location or self.folder

    def _unknown(self, name: str) -> ModelError:
        saved_names = ", ".join(self.names()) or "none"
        return ModelError(
            f"There is no model {name!r} in {self.folder}. Saved models: {saved_names}."
        )

    def _has(self, location: str, table_name: str) -> bool:
        return storage.exists(self.spark, f"{location}/{table_name}.parquet")

    def _path(self, location: str, table_name: str) -> str:
        if not self._has(location, table_name):
            raise ModelError(f"The table {table_name} is missing from {location}")
        return f"{location}/{table_name}.parquet"

    def _read(self, location: str, table_name: str) -> pa.Table:
        return storage.read_small_table(self.spark, self._path(location, table_name))

    def _load_slots(self, location: str) -> Preprocessing:
        table = self._read(location, SLOTS_TABLE).sort_by("slot")
        _check_numbering(table["slot"].to_pylist(), f"The slots saved in {location}")
        return Preprocessing(
            tuple(Slot(**row) for row in table.select(Slot._fields).to_pylist())
        )

    def _load_models(
        self, location: str, name_filter: str | None = None
    ) -> list[ClusterModel]:
        preprocessing = self._load_slots(location)
        all_centres = self._read(location, CENTRES_TABLE).sort_by("cluster_no")
        models = []
        for row in self._read(location, SETTINGS_TABLE).to_pylist():
            name = row["model_name"]
            if name_filter is None or name == name_filter:
                centres = all_centres.filter(pc.equal(all_centres["model_name"], name))
                matrix = _build_centre_matrix(name, centres, preprocessing.width)
                models.append(
                    ClusterModel(name, _parse_settings(row), preprocessing, matrix)
                )
        return models


def _parse_settings(row: dict) -> KMeansSettings:
    field_names = [field.name for field in fields(KMeansSettings)]
    return KMeansSettings(**{name: row[name] for name in field_names if name in row})


def _check_numbering(indices: list[int], description: str) -> None:
    if not indices or indices != list(range(len(indices))):
        raise ModelError(f"{description} are missing or not numbered 0, 1, 2, ...")


def _build_centre_matrix(name: str, centres: pa.Table, n_slots: int) -> np.ndarray:
    _check_numbering(
        centres["cluster_no"].to_pylist(), f"The centres of model {name!r}"
    )
    vectors = centres["centre"].to_numpy()
    for cluster_no, centre in enumerate(vectors):
        if len(centre) != n_slots:
            raise ModelError(
                f"Model {name!r} does not fit its preprocessing: centre {cluster_no} has "
                f"{len(centre)} entries, but there are {n_slots} slots."
            )
    return np.stack(vectors)
