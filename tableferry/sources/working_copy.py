"""A temporary store for dry-running a load or repair before applying it to the real warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import NameClashError
from tableferry.operators.slices import iter_staged_slices
from tableferry.schema.audit import MIGRATED_AT
from tableferry.scratch import (
    CountedRows,
    create_scratch_folder,
    register_scratch_cleanup,
)
from tableferry.sources.catalog import LOAD, PARTITION_TYPES, CatalogStore, CatalogTable
from tableferry.sources.tables import PartitionSpec

_BASE_LOAD = "adopted"
_BASE_PARTITION = f"{LOAD}={_BASE_LOAD}"


class WorkingCopy(CatalogStore):
    """An isolated, initially empty store in the shared scratch folder. Tables can be seeded from existing rows."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark,
            create_scratch_folder(spark, "copy"),
            prefix=f"copy_{uuid.uuid4().hex[:12]}_",
        )
        self._adopted: dict[tuple[str, str], CatalogTable] = {}
        register_scratch_cleanup(self.discard)

    def discard(self) -> None:
        """Drop the store's namespaces so they do not remain in the catalogue after their files are deleted."""
        if SparkSession.getActiveSession() is not None:
            for (namespace,) in self.spark.sql(
                f"SHOW NAMESPACES LIKE '{self.prefix}*'"
            ).collect():
                self.spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    def adopt(self, schema: str, name: str, rows: DataFrame) -> ShallowCloneTable:
        """Create a shallow clone of ``rows``. The data is read in place and is never copied or modified."""
        table = ShallowCloneTable(self, schema, name, rows)
        if table.exists():
            raise NameClashError(f"the working copy already has a table {table}")
        table.create(rows.schema)
        self._adopted[table.schema, table.name] = table
        return table

    def replay_loads(
        self,
        schema: str,
        name: str,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
    ) -> CatalogTable:
        """Create a table from ``rows`` with one append per distinct ``migrated_at`` value."""
        table = self.table(schema, name)
        table.create(rows.schema, layout=layout)
        for (migrated_at,) in rows.select(MIGRATED_AT).distinct().toLocalIterator():
            table.append(rows.filter(F.col(MIGRATED_AT).eqNullSafe(migrated_at)))
        return table

    def table(self, schema: str, name: str) -> CatalogTable:
        return self._adopted.get((schema.lower(), name.lower())) or super().table(
            schema, name
        )


class ShallowCloneTable(CatalogTable):
    """A table that exposes its base rows as an extra load partition until that partition is replaced."""

    def __init__(
        self, store: CatalogStore, schema: str, name: str, rows: DataFrame
    ) -> None:
        super().__init__(store, schema, name)
        self._rows: DataFrame | None = rows.withColumn(LOAD, F.lit(_BASE_LOAD))

    def read_with_novelty(self, name: str) -> DataFrame:
        """Read all rows, adding a boolean column ``name`` that flags rows written since the table was cloned."""
        return (
            self._stored()
            .withColumn(name, F.col(LOAD) != _BASE_LOAD)
            .drop(*PARTITION_TYPES)
        )

    def slices(self, max_rows: int) -> Iterator[CountedRows]:
        return iter_staged_slices(self.read(), max_rows)

    def _stored(self) -> DataFrame:
        written_df = super()._stored()
        return written_df if self._rows is None else written_df.unionByName(self._rows)

    def _partitions(self) -> list[str]:
        return super()._partitions() + ([] if self._rows is None else [_BASE_PARTITION])

    def _swap(self, dropped: Collection[str], added: Sequence[str]) -> None:
        super()._swap([path for path in dropped if path != _BASE_PARTITION], added)
        if _BASE_PARTITION in dropped:
            self._rows = None

    def _publish(
        self,
        columns: StructType,
        layout: PartitionSpec | None,
        partitions: Sequence[str],
    ) -> None:
        super()._publish(columns, layout, partitions)
        self._rows = None
