"""Upserts on plain Parquet."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.functions.common import all_of
from recordflow.operators.lookup import lookup
from recordflow.schemas import LONG, concat_schemas, struct_of
from recordflow.sinks.commits import Commit, VersionedFolder
from recordflow.sinks.files import write_and_count


class _Layer(NamedTuple):
    """Metadata for a directory of rows that are unique by key, including any partition values."""

    label: str
    rows: int
    partitions: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with the latest row per key, by ``newest_by`` and then write order.

    Each upsert writes its rows as a new layer, and ``read`` merges the layers. A layer is compacted
    only once newer layers hold ``growth`` times as many rows. This keeps both the layer count and
    write amplification logarithmic in the table size.

    ``partition_by`` optionally names an integer key column that enables partition pruning.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: str | None = None
    growth: int = 3

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert rows that must be unique by key. Return False if ``label`` was already applied."""

        def write_layer(
            new_commit: Commit, previous_commit: Commit | None
        ) -> list[_Layer]:
            version = F.lit(int(new_commit.label)).cast("long").alias("version")
            return _layers(previous_commit) + self._write(
                df.select(*self.schema.names, version), new_commit
            )

        commit = self._folder.append(write_layer, once=label)
        row_counts = [layer.rows for layer in _layers(commit)]
        compaction_candidates = [
            i
            for i, n in enumerate(row_counts)
            if sum(row_counts[i + 1 :]) >= self.growth * n
        ]
        if compaction_candidates:
            self._rewrite(compaction_candidates[0], lambda merged: merged)
        return commit is not None

    def delete(self, keys_df: DataFrame) -> None:
        """Rewrite the table without these keys. They remain only in ``superseded`` directories."""
        if not self.read(among=keys_df).isEmpty():
            self._rewrite(
                0, lambda merged: lookup(merged, keys_df, self.keys, "left_anti")
            )

    def read(
        self, partitions: Collection[int] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` and to the keys in ``among``."""
        layers = _layers(self._folder.latest())
        df = self._stored(layers, partitions)
        if among is not None:
            join_condition = all_of(df[key].eqNullSafe(among[key]) for key in self.keys)
            df = df.join(among, join_condition, "left_semi")
        return (self._merged(df) if len(layers) > 1 else df).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List the directories replaced by later layers. A retention job may remove them."""
        latest_commit = self._folder.latest()
        active_labels = {layer.label for layer in _layers(latest_commit)}
        folders = storage.iter_glob(self.spark, self.root, f"{self._folder.column}=*")
        labels = (folder.partition("=")[2] for folder in folders)
        return [
            self._folder.path(n)
            for n in labels
            if n not in active_labels and int(n) <= int(latest_commit.label)
        ]

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def _rewrite(
        self, start_index: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the layers from ``start_index`` onward into one, applying ``transform``."""

        def write_compacted_layer(
            new_commit: Commit, previous_commit: Commit
        ) -> list[_Layer]:
            merged = self._merged(self._stored(_layers(previous_commit)[start_index:]))
            return _layers(previous_commit)[:start_index] + self._write(
                transform(merged), new_commit
            )

        self._folder.append(write_compacted_layer)

    def _write(self, df: DataFrame, commit: Commit) -> list[_Layer]:
        """Write a layer and return it in a list, or return an empty list if ``df`` has no rows."""
        partition_cols = [self.partition_by] if self.partition_by else []
        output_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        count = write_and_count(
            output_df,
            lambda observed: observed.write.partitionBy(*partition_cols).parquet(
                commit.path
            ),
        )
        folders = (
            storage.iter_glob(self.spark, commit.path, "*=*") if partition_cols else []
        )
        partitions = [int(folder.partition("=")[2]) for folder in folders]
        return [_Layer(commit.label, count, partitions)] if count else []

    def _stored(
        self, layers: list[_Layer], partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [self._folder.path(layer.label) for layer in layers]
        if partitions is not None:
            paths = [
                storage.join(path, f"{self.partition_by}={value}")
                for path, layer in zip(paths, layers)
                for value in layer.partitions
                if value in partitions
            ]
        return self._folder.read(
            concat_schemas(self.schema, struct_of(version=LONG)), "parquet", paths
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.newest_by, "version"])


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``, nulls lowest. Partial aggregation limits skew."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_newest")).select(*keys, "_newest.*")


def _layers(commit: Commit | None) -> list[_Layer]:
    """Return the table's layers as of ``commit``, oldest first."""
    return [_Layer(*layer) for layer in commit.note] if commit else []
