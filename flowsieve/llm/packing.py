"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve
Language Modeling"). Pieces are assigned, longest first, to the fullest bin that has enough space
and contains nothing from the same source or duplicate cluster. This prevents a model from copying
between documents in the same sequence.

Pieces are hash-partitioned by id into shards of a few thousand, each packed independently. Every
shard has the corpus's source distribution, however skewed it is, and only sizes are shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tokens import Tokenizer
from flowsieve.llm.workspace import select_id_and_text, materialize_to_parquet

CAPACITY = 2048
SHARD_PIECES = 4096

_PIECE_ORDER = ["n_tokens", "doc_id", "first_token", "source", "cluster_id"]


@dataclass(slots=True)
class _Bin:
    number: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Bins indexed by free space. Bit r of ``_rooms`` is set while any bin has r free tokens."""

    def __init__(self):
        self._by_room: dict[int, list[_Bin]] = defaultdict(list)
        self._rooms = 0
        self._sources_in_all = -1

    def add(self, free_space: int, bin_: _Bin) -> None:
        self._by_room[free_space].append(bin_)
        self._rooms |= 1 << free_space
        self._sources_in_all &= bin_.sources

    def take_tightest(
        self, size: int, source: int, cluster: int
    ) -> tuple[int, _Bin] | None:
        """Pop the fullest conflict-free bin that fits ``size``; return (free space, bin) or None."""
        if self._sources_in_all & source:
            return None
        candidate_mask = self._rooms >> size << size
        while candidate_mask:
            lowest_bit = candidate_mask & -candidate_mask
            free_space = lowest_bit.bit_length() - 1
            bins = self._by_room[free_space]
            for i, bin_ in enumerate(bins):
                if not (bin_.sources & source or bin_.clusters & cluster):
                    del bins[i]
                    if not bins:
                        self._rooms ^= lowest_bit
                    return free_space, bin_
            candidate_mask ^= lowest_bit
        return None


def _conflict_bitmasks(values: Sequence) -> list[int]:
    """Assign a distinct bit to each duplicated value, and 0 to unique values and nulls."""
    duplicates = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    bitmasks = {value: 1 << i for i, value in enumerate(duplicates)}
    return [bitmasks.get(value, 0) for value in values]


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin number, offset) for each piece in input order. Ties between equally full bins
    go to the one that reached that fill level first."""
    open_bins, n_bins = _OpenBins(), 0
    for size, source, cluster in zip(
        sizes, _conflict_bitmasks(sources), _conflict_bitmasks(clusters)
    ):
        free_space, bin_ = open_bins.take_tightest(size, source, cluster) or (
            capacity,
            _Bin(n_bins),
        )
        n_bins = max(n_bins, bin_.number + 1)
        bin_.sources |= source
        bin_.clusters |= cluster
        if free_space > size:
            open_bins.add(free_space - size, bin_)
        yield bin_.number, capacity - free_space


def _choose_best_packing(
    pieces: pa.Table, capacity: int
) -> tuple[pa.Table, tuple, tuple]:
    """Try two orderings and return (pieces, bin numbers, offsets) for the one with fewer bins.

    One is by descending size. The other starts with the most frequent source, whose pieces each
    need a separate bin: if packed last, its small pieces would find every bin full or conflicting.
    """
    tiebreakers = [(name, "ascending") for name in _PIECE_ORDER[1:]]
    by_size = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    sources = by_size["source"].to_pylist()
    ((top_source, _),) = Counter(sources).most_common(1)
    by_source = by_size.take(
        sorted(range(len(sources)), key=lambda i: sources[i] != top_source)
    )

    def pack_in_order(table: pa.Table) -> tuple[pa.Table, tuple, tuple]:
        columns = (
            table[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        )
        return table, *zip(*best_fit(*columns, capacity))

    return min(
        pack_in_order(by_size),
        pack_in_order(by_source),
        key=lambda packing: max(packing[1]),
    )


def pack(
    items: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack ``items`` (doc_id, n_tokens, source, cluster_id) into bins of ``capacity`` tokens.

    The result has one row per piece: ``n_tokens`` tokens of ``doc_id``, starting at
    ``first_token``, are placed in ``bin_id`` at ``offset``; ``source`` and ``cluster_id`` are
    passed through. The result is independent of the input partitioning. A null source or cluster
    never conflicts, items with a null id or no tokens are dropped, and rows are deduplicated.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive.")
    sizes = items.select(
        F.col("doc_id").cast("long"),
        F.col("n_tokens").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster_id").cast("long"),
    )
    n_tokens = F.col("n_tokens")
    first_token = F.col("first_token")
    pieces = (
        materialize_to_parquet(sizes.distinct(), "document-sizes")
        .where("doc_id is not null and n_tokens > 0")
        .withColumn(
            "first_token",
            F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity))),
        )
        .withColumn("n_tokens", F.least(n_tokens - first_token, F.lit(capacity)))
    )
    n_shards = max(1, ceil(pieces.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard, bin_numbers, offsets = _choose_best_packing(
            shard.select(_PIECE_ORDER), capacity
        )
        bin_ids = [bin_number * n_shards + key[0].as_py() for bin_number in bin_numbers]
        return shard.append_column("bin_id", [bin_ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        pieces.select(_PIECE_ORDER).schema.add("bin_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", first_token), F.lit(n_shards))
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.toNullable())
        .select(
            "bin_id",
            "offset",
            "doc_id",
            "first_token",
            "n_tokens",
            "source",
            "cluster_id",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    cluster: str | None = None,
) -> DataFrame:
    """Run :func:`pack` on ``docs`` (doc_id, text, source), counting an end-of-text token for each.

    ``cluster`` names a column of duplicate cluster ids, such as the near-duplicate
    ``component_id``. By default, identical texts form a cluster. Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    items = docs.select(
        "doc_id",
        (tokenizer.count(text) + 1).alias("n_tokens"),
        "source",
        (F.col(cluster) if cluster else F.xxhash64(text)).alias("cluster_id"),
    )
    return pack(items, capacity)


def build_sequences(
    docs: DataFrame, layout: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one sequence per bin in ``layout``: ``bin_id``, unpadded ``token_ids``, and the
    ``doc_ids`` and ``offsets`` of its pieces for building attention masks."""
    token_ids = F.array_append(tokenizer.encode("text"), tokenizer.end_of_text).alias(
        "ids"
    )
    encoded = (
        select_id_and_text(docs).dropDuplicates(["doc_id"]).select("doc_id", token_ids)
    )
    piece = F.slice(
        "ids", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", piece.alias("ids")))
    )
    return (
        layout.join(encoded, "doc_id")
        .groupBy("bin_id")
        .agg(pieces.alias("pieces"))
        .select(
            "bin_id",
            F.flatten("pieces.ids").alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
