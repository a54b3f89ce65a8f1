"""Feature column definitions: names, order and types."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from flowsieve.functions.sql import array_of, quoted

LABEL = "label"

# Identifier, timestamp and label columns of a connection, which are never used as features.
RECORD_COLUMNS = (
    "conn_id",
    "sensor_id",
    "file_id",
    "source_file",
    "started_at",
    "received_at",
    LABEL,
    "class_name",
    "split",
)
# Metadata columns added to each input line during ingestion.
LINE_COLUMNS = ("line_text", "n_fields", "is_damaged", "reason", "feature", "outcome")


@dataclass(frozen=True)
class FeatureLayout:
    """The feature columns of a dataset.

    Also defines the unfitted preprocessing pipeline: numeric features are scaled, and categorical
    features are one-hot encoded and then scaled.
    """

    names: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, ignore: Collection[str] = RECORD_COLUMNS
    ) -> "FeatureLayout":
        """Infer the layout from a DataFrame's schema."""
        fields = [field for field in df.schema if field.name not in ignore]
        return cls(
            names=tuple(field.name for field in fields),
            numeric=tuple(
                f.name for f in fields if isinstance(f.dataType, NumericType)
            ),
        )

    @property
    def categorical(self) -> tuple[str, ...]:
        """The names of the non-numeric features, in order."""
        return tuple(name for name in self.names if name not in self.numeric)

    def feature_schema(self) -> StructType:
        """Return the schema of the feature columns."""
        return StructType(
            [
                StructField(
                    name, DoubleType() if name in self.numeric else StringType()
                )
                for name in self.names
            ]
        )

    def file_schema(self) -> StructType:
        """Return the schema of a data file: the features followed by the label."""
        return self.feature_schema().add(LABEL, StringType())

    def is_complete(self) -> Column:
        """Return true if all numeric features are non-null and finite, and false otherwise."""
        # 0 * x is zero only if x is finite. Checking each column separately would make the
        # generated scan code too large for the JVM to compile.
        return F.expr(" * ".join(["0D", *map(quoted, self.numeric)]) + " <=> 0D")

    def pattern_hash(self, seed: int = 0) -> Column:
        """Return a 64-bit hash of the row's feature values."""
        # Spark's hash skips nulls, so include a null mask in the hash input.
        features = [quoted(name) for name in self.names]
        null_mask = array_of((f"{name} is null" for name in features), "boolean")
        return F.expr(f"xxhash64({seed:d}, {null_mask}, {', '.join(features)})")

    def pattern_key(self) -> Column:
        """Return a compact 128-bit hash key for the features, unlikely to collide even among
        trillions of distinct rows."""
        # The single-row generator splits generated code that would be too large for the JVM to
        # compile.
        return F.explode(F.array(F.struct(self.pattern_hash(0), self.pattern_hash(1))))
