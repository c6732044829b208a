"""Read from relational databases over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SETTING_PREFIX = "spark.opsflow.database."


@dataclass(frozen=True)
class Database:
    """A JDBC URL and additional Spark JDBC options, such as `user` and `password`.

    `connections` limits the number of concurrent connections per read or write.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build from the `spark.opsflow.database.*` settings, or return None if `url` is unset."""
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        url = options.pop("url", None)
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections)) if url else None

    def dialect(self, spark: SparkSession):
        """Return Spark's JDBC dialect for this database."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It is only visible to this process, so it works for test runs in local mode, not on a cluster.
    """
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that every executor can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:opsflow_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Derby locks whole pages, so parallel connections only slow it down.
        yield Database(url, connections=1)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database, falling back to an embedded one for test runs."""
    configured = Database.from_settings(spark)
    with (
        nullcontext(configured) if configured else embedded_database(spark)
    ) as database:
        yield database


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Run a query in the database and read its result over a single connection."""
    return _build_jdbc_reader(spark, database).option("query", query).load()


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a full table, in parallel ranges of the numeric or date `partition_col` if given."""
    quote = database.dialect(spark).quoteIdentifier
    reader = _build_jdbc_reader(spark, database).option("dbtable", quote(table))
    if partition_col and database.connections > 1:
        bounds_sql = f"SELECT min({quote(partition_col)}) AS lo, max({quote(partition_col)}) AS hi"
        low, high = read_query(
            spark, database, f"{bounds_sql} FROM {quote(table)}"
        ).first()
        if low is not None:
            reader = reader.options(
                partitionColumn=partition_col, lowerBound=low, upperBound=high
            )
            reader = reader.option("numPartitions", database.connections)
    return reader.load()


def _build_jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    options = {"fetchsize": "2000", **database.options}
    return spark.read.format("jdbc").options(url=database.url, **options)
