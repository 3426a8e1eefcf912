"""Read catalogs and row counts from the live stores, as input for reconciliation and planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import RequestError
from tableferry.frames import (
    prepend_literal_columns,
    run_concurrently,
    records_to_df,
    union_all,
)
from tableferry.functions.names import isin_ignore_case, lake_namespace
from tableferry.history.reports import read_reports
from tableferry.jobs.stores import Stores
from tableferry.reconcile import counts
from tableferry.reconcile.tables import LakeCoverage
from tableferry.schema.inventory import TABLE_ID, tables_with_stats
from tableferry.sources import metadata
from tableferry.sources.snapshot import COLUMNS


def get_source_counts(
    stores: Stores, schema: str, tables: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return a source schema's row counts. ``exact=False`` uses table statistics, which is fast but may be stale."""
    source = stores.source
    if exact:
        return metadata.counted_tables(source, [schema], tables)
    table_stats = tables_with_stats(
        metadata.source_tables(source), metadata.source_partitions(source)
    )
    return table_stats.filter(isin_ignore_case("table_schema", [schema]))


def get_lake_counts(
    stores: Stores, target_schemas: Sequence[str], tables: Sequence[str] | None = None
) -> DataFrame:
    """Return the exact row counts and the columns of the given schemas' lake tables, in ``lake_tables`` format.

    Namespaces are reported with the default suffix, whatever suffix the lake uses, because reconciliation relies on it.
    """

    def get_schema_counts(schema: str) -> DataFrame:
        counts_df = metadata.counted_tables(
            stores.lake, [stores.lake_namespace(schema)], tables
        )
        return prepend_literal_columns(
            counts_df.drop("table_schema"), lake_schema=lake_namespace(schema)
        )

    return union_all(map(get_schema_counts, target_schemas))


def get_warehouse_counts(
    stores: Stores,
    target_schemas: Sequence[str],
    tables: Sequence[str] | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return the given warehouse schemas' row counts in ``wh_tables`` format. ``exact=False`` uses the catalog."""
    if exact:
        counts_df = metadata.counted_tables(stores.warehouse, target_schemas, tables)
        return counts_df.select(
            "table_schema", "table_name", F.col("row_count").alias("table_rows")
        )
    return metadata.warehouse_tables(stores.warehouse).filter(
        isin_ignore_case("table_schema", target_schemas)
    )


def reconcile_stores(
    stores: Stores,
    store_pair: str,
    source_schema: str,
    scope: counts.Scope,
    exact: bool = True,
) -> counts.Reconciliation:
    """Reconcile two live stores for the target schema in ``scope``. ``store_pair`` names them, e.g. 'source-lake'."""
    schemas = [scope.schema]
    if store_pair == "lake-warehouse":
        return counts.compare_lake_warehouse(
            get_lake_counts(stores, schemas, scope.tables),
            get_warehouse_counts(stores, schemas, scope.tables, exact),
            scope,
        )
    source_df = get_source_counts(
        stores, source_schema, scope.tables, exact
    ).withColumn("table_schema", F.lit(scope.schema))
    if store_pair == "source-lake":
        return counts.compare_source_lake(
            source_df, get_lake_counts(stores, schemas, scope.tables), scope
        )
    if store_pair == "source-warehouse":
        return counts.compare_source_warehouse(
            source_df, get_warehouse_counts(stores, schemas, scope.tables, exact), scope
        )
    raise RequestError(f"unknown pair of stores {store_pair!r}")


def get_lake_coverage(
    stores: Stores, source_schema: str, target_schema: str
) -> LakeCoverage:
    """Compare a source schema's table list with that of its lake namespace, without reading any table data."""
    return LakeCoverage(
        _table_names_to_df(
            stores.spark,
            stores.source.list_tables(source_schema),
            table_schema=target_schema,
        ),
        _table_names_to_df(
            stores.spark,
            stores.list_lake(target_schema),
            lake_schema=lake_namespace(target_schema),
        ),
    )


def list_source_tables(stores: Stores, schema: str) -> DataFrame:
    """List a source schema's base tables in ``cat_tables`` format, with null object ids. Works for any store type."""
    table_names = stores.source.list_tables(schema)
    return _table_names_to_df(
        stores.spark,
        table_names,
        object_id=None,
        table_schema=schema,
        table_type="BASE TABLE",
    )


def export_catalogs(
    stores: Stores,
    target_schemas: Sequence[str],
    folder: str,
    report_folder: str | None = None,
) -> list[str]:
    """Write the catalogs of all three stores to a new snapshot folder, and return the snapshot's table names.

    The results in ``report_folder``, if given, are exported as the snapshot's run history.
    """
    wh_tables = metadata.counted_tables(stores.warehouse, target_schemas)
    wh_columns = wh_tables.select(
        *TABLE_ID, F.posexplode("column_names").alias("place", "column_name")
    )
    catalogs = {
        "cat_tables": metadata.source_tables(stores.source),
        "cat_columns": metadata.source_columns(stores.source),
        "cat_keys": metadata.source_keys(stores.source),
        "cat_partitions": metadata.source_partitions(stores.source),
        "lake_tables": get_lake_counts(stores, target_schemas),
        "wh_tables": wh_tables.select(
            *TABLE_ID, F.col("row_count").alias("table_rows")
        ),
        "wh_columns": wh_columns.select(
            *TABLE_ID, "column_name", (F.col("place") + 1).alias("ordinal_position")
        ),
    }
    if report_folder:
        results = read_reports(stores.spark, report_folder)
        catalogs["run_results"] = results.to(StructType.fromDDL(COLUMNS["run_results"]))
    run_concurrently(
        stores.spark,
        lambda name: catalogs[name].write.parquet(f"{folder}/{name}.parquet"),
        catalogs,
    )
    return list(catalogs)


def _table_names_to_df(
    spark: SparkSession, names: Sequence[str], **literals: object
) -> DataFrame:
    return prepend_literal_columns(
        records_to_df(
            spark, [{"table_name": name} for name in names], "table_name string"
        ),
        **literals,
    )
