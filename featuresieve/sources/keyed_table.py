"""A versioned Parquet table with one row per key and atomic upserts."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import quote_all, struct_of
from featuresieve.sources import files
from featuresieve.sources.files import RecordLog

# An upsert compacts the table first if it has at least this many parts.
MAX_PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, ordered by ``newest_by``.

    The table is a list of *parts*, each a directory with unique keys. Reads deduplicate across
    parts. An upsert writes only the incoming rows as a new part, then commits a version record with
    the updated list. Files are immutable, so an interrupted upsert leaves the previous version
    readable. Upserts are idempotent. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str]
    _own_parts: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        return self._resolve(self._current()[1])

    def create(self, df: DataFrame) -> None:
        """Write the initial version. The keys in ``df`` must already be unique."""
        if len(self._versions):
            raise SelectionError(f"{self.folder} holds a table already")
        self._versions.write(0, [self._write(df)])

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by key. A null in ``newest_by`` is treated as older than any value."""
        if len(self._current()[1]) >= MAX_PARTS:
            self.compact()
        n_versions, parts = self._current()
        self._versions.write(
            n_versions, [*parts, self._write(self._newest(updates_df))]
        )

    def compact(self) -> None:
        """Merge the latest parts, skipping leading parts larger than all later ones combined.

        Superseded parts are retained until the next compaction for in-flight readers. Those written
        by this instance are then deleted; ``superseded`` lists any left by earlier runs.
        """
        n_versions, parts = self._current()
        for part in self._own_parts - set(parts):
            files.remove(self.spark, self._path(part))
            self._own_parts.remove(part)
        sizes = [files.get_size_bytes(self.spark, self._path(part)) for part in parts]
        start_index = 0
        while start_index < len(parts) - 2 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        if len(parts) > 1:
            compacted_part = self._write(self._resolve(parts[start_index:]))
            self._versions.write(n_versions, [*parts[:start_index], compacted_part])

    def superseded(self) -> list[str]:
        """List directories not in the current version, for the caller's retention policy."""
        if not files.exists(self.spark, self._path("")):
            return []
        unused = set(files.list_subfolders(self.spark, self._path(""))) - set(
            self._current()[1]
        )
        return sorted(map(self._path, unused))

    @property
    def _versions(self) -> RecordLog:
        return RecordLog(self.spark, f"{self.folder}/versions")

    def _current(self) -> tuple[int, list[str]]:
        n_versions = len(self._versions)
        return n_versions, self._versions.read(n_versions - 1) if n_versions else []

    def _path(self, part: str) -> str:
        return f"{self.folder}/data/{part}"

    def _write(self, df: DataFrame) -> str:
        part = uuid.uuid4().hex[:16]
        df.selectExpr(*quote_all(self.schema.names)).write.parquet(self._path(part))
        self._own_parts.add(part)
        return part

    def _resolve(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(*map(self._path, parts))
        return self._newest(df) if len(parts) > 1 else df

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key.

        Uses an aggregation rather than a window so hot keys are reduced before the shuffle.
        """
        values = struct_of(
            quote_all(name for name in self.schema.names if name not in self.keys)
        )
        latest_expr = F.expr(
            f"max_by({values}, {struct_of(quote_all(self.newest_by))}) AS _newest"
        )
        keys = quote_all(self.keys)
        latest_df = df.groupBy(*keys).agg(latest_expr).select(*keys, "_newest.*")
        return latest_df.selectExpr(*quote_all(self.schema.names))
