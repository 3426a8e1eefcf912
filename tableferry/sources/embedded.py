"""A database for trial extracts and loads when no real database is available."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tableferry.errors import RequestError
from tableferry.scratch import is_local_mode, create_scratch_folder
from tableferry.sources.jdbc import Database, JdbcStore, JdbcTable

# Spark config prefix for the trial database's url, user and password settings.
TRIAL_DATABASE_SETTING = "spark.tableferry.trialDatabase"
TRIAL_SCHEMA = "tableferry_trial"


def trial_database(spark: SparkSession) -> Database:
    """Return the session's configured trial database, falling back to a new embedded Apache Derby database.

    Derby ships with Spark and opens no port, but is only visible to the process that started it. A session with
    separate executors must therefore configure a database.
    """
    url, user, password = (
        spark.conf.get(f"{TRIAL_DATABASE_SETTING}.{name}", None)
        for name in ("url", "user", "password")
    )
    if url:
        return Database(url, user, password)
    if not is_local_mode(spark):
        raise RequestError(
            f"executors cannot reach an embedded database; set {TRIAL_DATABASE_SETTING}.url"
        )
    # Keep Derby's log out of the working directory, and skip disk syncs since the database is temporary.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    properties.putIfAbsent("derby.system.durability", "test")
    folder_uri = urlparse(create_scratch_folder(spark, "database"))
    storage = "directory" if folder_uri.scheme == "file" else "memory"
    return Database(f"jdbc:derby:{storage}:{folder_uri.path}/data;create=true")


def trial_table(spark: SparkSession, label: str) -> JdbcTable:
    """Return a handle to a uniquely named table in the :func:`trial_database`."""
    return JdbcTable(
        JdbcStore(spark, trial_database(spark)),
        TRIAL_SCHEMA,
        f"{label}_{uuid.uuid4().hex}",
    )
