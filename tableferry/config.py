"""Build the source, lake and warehouse stores from a configuration.

A configuration has the optional sections ``source``, ``lake`` and ``warehouse``. Each specifies a ``kind`` and the
settings for that store type:

* ``jdbc`` and ``olap``: the fields of :class:`tableferry.sources.jdbc.Database`;
* ``catalog``: ``root``, ``prefix``;
* ``transactional``: ``catalog``, ``table_format``;
* ``folder``: ``folder``, ``tables``.

Passwords are not stored in the configuration: ``password_variable`` names the environment variable to read instead.
The top-level setting ``lake_suffix`` sets the suffix of the lake namespaces.
"""

from __future__ import annotations

import inspect
import logging
import os
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from tableferry.errors import RequestError
from tableferry.functions.names import LAKE_SUFFIX
from tableferry.jobs.stores import Stores
from tableferry.sources.catalog import CatalogStore
from tableferry.sources.folder import FolderStore
from tableferry.sources.jdbc import Database, JdbcStore
from tableferry.sources.olap import OlapWarehouse
from tableferry.sources.tables import TableStore
from tableferry.sources.transactional import TransactionalCatalogStore

log = logging.getLogger(__name__)

Made = TypeVar("Made")

STORE_TYPES_BY_ROLE: dict[str, dict[str, type[TableStore]]] = {
    "source": {"jdbc": JdbcStore, "catalog": CatalogStore, "folder": FolderStore},
    "lake": {"catalog": CatalogStore, "transactional": TransactionalCatalogStore},
    "warehouse": {"olap": OlapWarehouse, "jdbc": JdbcStore, "catalog": CatalogStore},
}


def open_stores(spark: SparkSession, config: Mapping[str, Any]) -> Stores:
    """Build the configured stores without connecting to any database."""
    stores = {
        role: _open_store(spark, role, **config[role])
        for role in STORE_TYPES_BY_ROLE
        if role in config
    }
    return Stores(spark, **stores, lake_suffix=config.get("lake_suffix", LAKE_SUFFIX))


def _open_store(
    spark: SparkSession, role: str, kind: str | None = None, **settings: Any
) -> TableStore:
    store_class = STORE_TYPES_BY_ROLE[role].get(kind)
    if store_class is None:
        raise RequestError(
            f"the {role}'s kind must be one of {list(STORE_TYPES_BY_ROLE[role])}, not {kind!r}"
        )
    if issubclass(store_class, JdbcStore):
        return store_class(spark, _build_database(role, **settings))
    if (
        store_class is CatalogStore
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning(
            "the session has no metastore, so the %s's tables will be forgotten when it ends",
            role,
        )
    return _call_factory(role, store_class, spark, **settings)


def _build_database(
    role: str, password_variable: str | None = None, **settings: Any
) -> Database:
    if "password" in settings:
        raise RequestError(
            f"keep the {role}'s password in the environment, and name it in password_variable"
        )
    if password_variable and password_variable not in os.environ:
        raise RequestError(f"the environment variable {password_variable} is not set")
    return _call_factory(
        role,
        Database,
        password=os.environ[password_variable] if password_variable else None,
        **settings,
    )


def _call_factory(
    role: str, factory: Callable[..., Made], *args: Any, **settings: Any
) -> Made:
    """Call ``factory``, raising :class:`RequestError` for unknown or missing settings."""
    try:
        inspect.signature(factory).bind(*args, **settings)
    except TypeError as error:
        raise RequestError(f"wrong settings for the {role}: {error}") from None
    return factory(*args, **settings)
