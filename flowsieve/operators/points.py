"""Rows encoded as feature vectors by a fitted preprocessing model."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import takewhile
from math import ceil
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from flowsieve.errors import ModelError
from flowsieve.frames import cached, has_few_splits, spread
from flowsieve.functions.blocks import (
    ONE_HOT_INDICES_COL,
    NO_INDEX,
    NUMERIC_COL,
    TARGET_COL,
    WEIGHT_COL,
    VectorBlock,
    CompactBlock,
    sum_to_batches,
    serialize_blocks,
    ml_vectors,
    sort_within_chunks,
    pack,
    read_blocks,
    read_narrow_blocks,
    read_sparse_blocks,
    sparse_lists,
    deserialize_blocks,
    read_partial_sums,
)
from flowsieve.functions.sql import array_of, quoted, text_literal
from flowsieve.layout import FeatureLayout
from flowsieve.models import Preprocessing

FEATURES = "features"

_CATEGORIES_PER_MAP = 8
_LEAST_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000
_SUMS_PER_TASK = 64
_PARTITIONS_PER_SUM = 5
_ALL_ROWS_CONDITION = "true"


def _resolve_layout(df: DataFrame, preprocessing: Preprocessing) -> FeatureLayout:
    """Validate the schema of ``df`` against ``preprocessing`` and return the feature layout."""
    types = {field.name: field.dataType for field in df.schema}
    slot_counts = Counter(slot.feature for slot in preprocessing.slots)
    names = tuple(slot_counts)
    if missing := [name for name in names if name not in types]:
        raise ModelError(
            f"The rows lack features that the model needs: {', '.join(missing)}"
        )
    numeric = tuple(name for name in names if isinstance(types[name], NumericType))
    leading_slots = takewhile(lambda slot: slot.category is None, preprocessing.slots)
    if numeric != tuple(
        slot.feature for slot in leading_slots if slot_counts[slot.feature] == 1
    ):
        raise ModelError(
            "The model and the rows disagree on which features are numbers."
        )
    return FeatureLayout(names, numeric)


def _build_slot_lookup_sql(feature: str, preprocessing: Preprocessing) -> str:
    """Build category-to-slot SQL, hash-bucketed into small maps as Spark map lookups are linear."""
    slots = preprocessing.category_slots(feature)
    column = quoted(feature)
    if not slots:
        return str(NO_INDEX)
    buckets = [[] for _ in range(ceil(len(slots) / _CATEGORIES_PER_MAP))]
    for category, slot in slots.items():
        buckets[crc32(category.encode()) % len(buckets)].append(
            f"{text_literal(category)}, {slot}"
        )
    maps_sql = ", ".join(f"map({', '.join(pairs)})" for pairs in buckets)
    hash_sql = f"crc32(coalesce(string({column}), ''))" if len(buckets) > 1 else 0
    return f"coalesce(array({maps_sql})[int({hash_sql} % {len(buckets)})][{column}], {NO_INDEX})"


def get_default_partition_count(n_rows: int) -> int:
    """Return the default partition count for fitting, based on row count and never on core count."""
    return max(_LEAST_PARTITIONS, ceil(n_rows / _ROWS_PER_PARTITION))


@dataclass(frozen=True)
class Points:
    """A DataFrame of encoded features with optional passthrough columns.

    Each row stores its raw numeric values plus one slot index per categorical feature. This
    encoding does not grow with cardinality, is built by Spark codegen, and is what gets cached,
    shuffled and passed to tasks. Full vectors are materialized only where they are consumed.
    """

    frame: DataFrame
    preprocessing: Preprocessing
    layout: FeatureLayout
    is_spread: bool = False
    nonzero_only: bool = False
    known_counts: Mapping[str, int] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        preprocessing: Preprocessing,
        passthrough_cols: Sequence[str] = (),
    ) -> Self:
        """Encode a batch or streaming DataFrame, keeping ``passthrough_cols``."""
        layout = _resolve_layout(df, preprocessing)
        numeric_exprs = [f"double({quoted(name)})" for name in layout.numeric]
        one_hot_exprs = [
            _build_slot_lookup_sql(name, preprocessing) for name in layout.categorical
        ]
        encoded_df = df.selectExpr(
            *map(quoted, passthrough_cols),
            f"{array_of(numeric_exprs, 'double')} as {NUMERIC_COL}",
            f"{array_of(one_hot_exprs, 'int')} as {ONE_HOT_INDICES_COL}",
        )
        return cls(encoded_df, preprocessing, layout)

    @property
    def carried(self) -> list[str]:
        """The names of the passthrough columns."""
        return [
            name
            for name in self.frame.columns
            if name not in (NUMERIC_COL, ONE_HOT_INDICES_COL)
        ]

    def with_frame(self, df: DataFrame) -> Self:
        """Wrap a derived DataFrame with the same encoding, clearing cached row counts."""
        return replace(self, frame=df, known_counts=None)

    def with_count(self, n_rows: int, condition: str = _ALL_ROWS_CONDITION) -> Self:
        """Return a copy with a cached row count for ``condition`` (all rows by default)."""
        return replace(
            self, known_counts={**(self.known_counts or {}), condition: n_rows}
        )

    def count(self) -> int:
        """Return the number of points. Triggers a scan unless the count is cached."""
        return (self.known_counts or {}).get(_ALL_ROWS_CONDITION) or self.frame.count()

    def with_column(self, name: str, value: Column) -> Self:
        """Return a copy with a column added or replaced."""
        return self.with_frame(self.frame.withColumn(name, value))

    def extended(self, transform: Callable[[Self], DataFrame]) -> Self:
        """Apply ``transform`` while preserving the encoded features it would otherwise drop."""
        with_encoded = self.with_column(
            "_encoded", F.struct(NUMERIC_COL, ONE_HOT_INDICES_COL)
        )
        return self.with_frame(
            transform(with_encoded).select("*", "_encoded.*").drop("_encoded")
        )

    def where(self, condition: Column | str) -> Self:
        """Filter the points by a condition on their passthrough columns."""
        points = self.with_frame(self.frame.where(condition))
        if isinstance(condition, str) and condition in (self.known_counts or {}):
            return points.with_count(self.known_counts[condition])
        return points

    def carrying(self, *columns: str) -> Self:
        """Return a copy with only the given passthrough columns."""
        return replace(
            self,
            frame=self.frame.selectExpr(
                *map(quoted, columns), NUMERIC_COL, ONE_HOT_INDICES_COL
            ),
        )

    def nonzero(self) -> Self:
        """Return a copy that treats all-zero vectors as invalid, like those missing a numeric value."""
        return replace(self, nonzero_only=True)

    def without_negatives(self) -> Self:
        """Return a copy with negative values clipped to 0."""
        clipped_exprs = [
            f"greatest({NUMERIC_COL}[{i}], 0)" for i in range(len(self.layout.numeric))
        ]
        return self.with_column(NUMERIC_COL, F.expr(array_of(clipped_exprs, "double")))

    def count_negatives(self) -> int:
        """Count the negative entries across all vectors."""
        slots = enumerate(self.preprocessing.slots[: len(self.layout.numeric)])
        values_sql = array_of(
            (f"{NUMERIC_COL}[{i}]" for i, slot in slots if slot.std_dev), "double"
        )
        negative_df = self.frame.where(f"array_min({NUMERIC_COL}) < 0")
        return (
            negative_df.selectExpr(f"explode({values_sql}) as number")
            .where("number < 0")
            .count()
        )

    def spread(self) -> Self:
        """Distribute the points across all cores for work that costs far more than the scan."""
        return (
            self
            if self.is_spread
            else replace(self, frame=spread(self.frame), is_spread=True)
        )

    @contextmanager
    def reused(self) -> Iterator[Self]:
        """Yield the points prepared for reuse over a few passes.

        Small inputs are repartitioned and cached. Large inputs are rescanned instead, because the
        cache would be many times the size of the source files and no faster to read.
        """
        if self.is_spread or not has_few_splits(self.frame):
            yield self
            return
        points = self.spread()
        with cached(points.frame):
            yield points

    @contextmanager
    def packed(self) -> Iterator[Self]:
        """Cache the vectors and any weights and targets as compressed blocks for many passes.

        Blocks from a large scan are repartitioned evenly to a multiple of the core count.
        """
        passthrough_cols = [
            name for name in (WEIGHT_COL, TARGET_COL) if name in self.carried
        ]
        schema = ", ".join(
            f"{name} binary"
            for name in (NUMERIC_COL, ONE_HOT_INDICES_COL, *passthrough_cols)
        )
        blocks = (
            self.carrying(*passthrough_cols)
            .spread()
            .frame.mapInArrow(pack, f"n_rows bigint, {schema}")
        )
        if not (self.is_spread or has_few_splits(self.frame)):
            n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
            blocks = blocks.repartition(
                n_cores * ceil(self.frame.rdd.getNumPartitions() / n_cores)
            )
        with cached(blocks):
            yield replace(self, frame=blocks, is_spread=True)

    def arranged(self, key: Column | str, n_partitions: int | None = None) -> Self:
        """Repartition and sort the points deterministically by the hash of a unique key.

        Seeded fits sample per partition and in row order. This makes them reproducible
        regardless of file layout, input row order and core count.
        """
        n_partitions = n_partitions or get_default_partition_count(self.count())
        keyed_df = self.frame.withColumn("_key", F.xxhash64(key))
        sorted_df = (
            keyed_df.repartition(n_partitions, "_key")
            .sortWithinPartitions("_key")
            .drop("_key")
        )
        return replace(self, frame=sorted_df, is_spread=True)

    def counted(self, n_partitions: int | None = None) -> Self:
        """Deduplicate points, passing through only their count as ``weight``; apply :meth:`arranged`."""
        counts = self.frame.groupBy(NUMERIC_COL, ONE_HOT_INDICES_COL).agg(
            F.sum(F.lit(1.0)).alias(WEIGHT_COL)
        )
        n_partitions = n_partitions or get_default_partition_count(self.count())
        return self.with_frame(counts).arranged(
            F.struct(NUMERIC_COL, ONE_HOT_INDICES_COL), n_partitions
        )

    @contextmanager
    def condensed(
        self, n_partitions: int | None = None, target: Column | int = 0
    ) -> Iterator[Self]:
        """Yield distinct (point, ``target``) pairs with their counts, packed for :meth:`narrow_sum`.

        Points with the same categories are sorted together, so each block uses few slots. As in
        :meth:`arranged`, the blocks are deterministic for a given set of rows.
        """
        n_partitions = n_partitions or get_default_partition_count(self.count())
        key = F.xxhash64(NUMERIC_COL, ONE_HOT_INDICES_COL, TARGET_COL)
        counts = (
            self.frame.groupBy(
                NUMERIC_COL,
                ONE_HOT_INDICES_COL,
                F.lit(target).cast("int").alias(TARGET_COL),
            )
            .agg(F.sum(F.lit(1.0)).alias(WEIGHT_COL))
            .withColumns({"_kind": F.xxhash64(ONE_HOT_INDICES_COL), "_key": key})
            .repartition(n_partitions, "_key")
            .sortWithinPartitions("_kind", "_key")
        )
        with replace(self, frame=counts, is_spread=True).packed() as blocks:
            yield blocks

    def block_reader(
        self,
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[VectorBlock]]:
        """Return a function that tasks use to decode Arrow batches of ``frame`` into vector blocks."""
        std_devs = self.preprocessing.std_devs
        return partial(read_blocks, std_devs=std_devs, nonzero_only=self.nonzero_only)

    def map_blocks(
        self,
        func: Callable[[VectorBlock], Iterable[Sequence[pa.Array]]],
        schema: str | StructType,
        sort_col: str | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and emit each set of its columns with the passthrough columns.

        If ``sort_col`` is given, each task sorts its output by it in chunks to co-locate close values.
        """
        added_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        output_schema = StructType(
            [*(self.frame.schema[name] for name in self.carried), *added_schema]
        )
        block_reader = self.block_reader()
        names = output_schema.names

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in block_reader(batches):
                for columns in func(block):
                    yield pa.record_batch(
                        [*block.columns.columns, *columns], names=names
                    )

        def map_and_sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return sort_within_chunks(map_partition(batches), sort_col)

        return self.frame.mapInArrow(
            map_and_sort if sort_col else map_partition, output_schema.toNullable()
        )

    def weighted_sum(
        self, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Return the flattened sum of ``statistic(vectors, weights)`` over all blocks, or None if empty.

        Each task computes a partial sum. With many tasks, these are merged by tree aggregation.
        """
        block_reader = self.block_reader()

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_to_batches(
                statistic(block.vectors, block.weights())
                for block in block_reader(batches)
            )

        return self._total(sum_partition)

    def narrow_sum(
        self, statistic: Callable[[CompactBlock], np.ndarray], block_rows: int
    ) -> np.ndarray | None:
        """Like :meth:`weighted_sum`, but for :meth:`condensed` points, skipping unused slots."""
        reader_args = self.preprocessing.std_devs, self.nonzero_only, block_rows

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_to_batches(
                map(statistic, read_narrow_blocks(batches, *reader_args))
            )

        return self._total(sum_partition)

    @contextmanager
    def repeated_sums(
        self, block_rows: int
    ) -> Iterator[Callable[[Callable], np.ndarray | None]]:
        """Yield a single-precision :meth:`narrow_sum` function for fits with many iterations.

        Blocks are scaled, compacted and cached once, so each pass only has to decompress them.
        """
        reader_args = self.preprocessing.std_devs, self.nonzero_only, block_rows
        blocks = self.frame.mapInArrow(
            lambda batches: serialize_blocks(read_narrow_blocks(batches, *reader_args)),
            ", ".join(f"{name} binary" for name in CompactBlock._fields),
        )
        serialized = self.with_frame(blocks)

        def sum_statistic(
            statistic: Callable[[CompactBlock], np.ndarray],
        ) -> np.ndarray | None:
            return serialized._total(
                lambda batches: sum_to_batches(
                    map(statistic, deserialize_blocks(batches))
                )
            )

        with cached(blocks):
            yield sum_statistic

    def _total(self, sum_partition: Callable) -> np.ndarray | None:
        sums = self.frame.mapInArrow(sum_partition, "total binary")
        n_tasks = self.frame.rdd.getNumPartitions()
        while n_tasks > _SUMS_PER_TASK:
            n_tasks = ceil(n_tasks / _SUMS_PER_TASK)
            sums = sums.repartition(n_tasks).mapInArrow(
                lambda b: sum_to_batches(read_partial_sums(b)), sums.schema
            )
        partial_sums = list(read_partial_sums(sums.toArrow().to_batches()))
        return sum(partial_sums) if partial_sums else None

    def _map_sparse(self, func: Callable, added_schema: StructType) -> DataFrame:
        output_schema = StructType(
            [*(self.frame.schema[name] for name in self.carried), *added_schema]
        )
        std_devs = self.preprocessing.std_devs
        passthrough_cols = self.carried
        names = output_schema.names

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    columns = [
                        *batch.select(passthrough_cols).columns,
                        *func(batch, std_devs),
                    ]
                    yield pa.record_batch(columns, names=names)

        return self.frame.mapInArrow(map_partition, output_schema.toNullable())

    def vectors(self) -> DataFrame:
        """Return the passthrough columns and a Spark ML ``features`` vector for each complete point."""
        vectors = self._map_sparse(
            ml_vectors, StructType([StructField(FEATURES, VectorUDT())])
        )
        return vectors.withMetadata(
            FEATURES, {"ml_attr": {"num_attrs": self.preprocessing.width}}
        )

    @contextmanager
    def sums_over(
        self, vectors: DataFrame, block_rows: int
    ) -> Iterator[Callable[[Callable], np.ndarray | None]]:
        """Like :meth:`repeated_sums`, in double precision, using the :meth:`vectors` of the
        :meth:`counted` points. Avoids rescanning the source if a fit has already cached them.
        """
        vector_struct = F.unwrap_udt(FEATURES)
        n_numeric = len(self.layout.numeric)
        sparse_df = vectors.select(
            WEIGHT_COL,
            *(vector_struct[name].alias(name) for name in ("indices", "values")),
        )
        category_hash = F.xxhash64(F.filter("indices", lambda slot: slot >= n_numeric))

        def build_compact_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return serialize_blocks(
                read_sparse_blocks(sort_within_chunks(batches, "kind"), block_rows),
                "f8",
            )

        schema = ", ".join(f"{name} binary" for name in CompactBlock._fields)
        blocks = sparse_df.withColumn("kind", category_hash).mapInArrow(
            build_compact_blocks, schema
        )
        # Coalesce to cut overhead: summing one partition takes little longer than launching its task.
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        n_waves = ceil(vectors.rdd.getNumPartitions() / (_PARTITIONS_PER_SUM * n_cores))
        serialized = self.with_frame(blocks.coalesce(n_cores * max(n_waves, 1)))

        def sum_statistic(
            statistic: Callable[[CompactBlock], np.ndarray],
        ) -> np.ndarray | None:
            return serialized._total(
                lambda batches: sum_to_batches(
                    map(statistic, deserialize_blocks(batches, "f8"))
                )
            )

        with cached(serialized.frame):
            yield sum_statistic

    def dense(self) -> DataFrame:
        """Return the passthrough columns and a ``features`` array, null if a numeric value is missing."""
        return self.map_blocks(
            lambda block: [[block.as_lists()]], f"{FEATURES} array<double>"
        )

    def sparse(self) -> DataFrame:
        """Return the passthrough columns with each vector's non-zero ``slots`` and ``entries``.

        Both are null if a numeric value is missing. ``n_unmatched`` counts the categorical
        features whose value has no slot.
        """
        n_unmatched = F.size(ONE_HOT_INDICES_COL) - F.size(
            F.array_remove(ONE_HOT_INDICES_COL, NO_INDEX)
        )
        vectors = self.with_column("n_unmatched", n_unmatched)._map_sparse(
            sparse_lists, StructType.fromDDL("slots array<int>, entries array<double>")
        )
        return vectors.selectExpr(
            *map(quoted, self.carried), "slots", "entries", "n_unmatched"
        )
