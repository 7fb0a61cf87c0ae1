"""Read, replace and upsert tables in a relational database over JDBC.

Spark tasks commit independently, so they never write directly to the target table. They load a
staging table in parallel, which is then applied to the target in a single database transaction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from annuary.session import is_local_mode
from annuary.storage import derby
from annuary.storage.scratch import create_scratch_folder

SCRATCH_URL_SETTING = "spark.annuary.scratch.jdbc.url"

FETCH_SIZE = 20_000
INSERT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class _Dialect:
    jdbc_class: str
    text: str
    instant: str
    rename: str
    ignores_trailing_spaces: bool = False
    is_embedded: bool = False
    needs_detours: bool = False


_DIALECTS = {
    "jdbc:postgresql:": _Dialect(
        jdbc_class="org.postgresql.Driver",
        text="TEXT",
        instant="TIMESTAMP WITH TIME ZONE",
        rename="ALTER TABLE {} RENAME TO {}",
    ),
    "jdbc:derby:": _Dialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        text="VARCHAR(32672)",
        instant="TIMESTAMP",
        rename="RENAME TABLE {} TO {}",
        ignores_trailing_spaces=True,
        is_embedded=True,
        needs_detours=True,
    ),
}


@dataclass(frozen=True)
class Database:
    """A PostgreSQL (15 or later) or embedded Derby database. Derby timestamps are in UTC.

    Attributes:
        url: The JDBC URL. The matching JDBC driver must be on Spark's classpath.
        user: The database user, unless specified in the URL.
        password: The user's password.
        read_connections: Maximum number of tasks reading a table concurrently.
        write_connections: Maximum number of tasks writing a table concurrently.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    read_connections: int = 8
    write_connections: int = 8

    def __post_init__(self) -> None:
        if not (self.url or "").startswith(tuple(_DIALECTS)):
            raise ValueError(
                f"a database needs a URL that begins with {' or '.join(_DIALECTS)}"
            )

    def read(
        self,
        spark: SparkSession,
        schema: str,
        table: str,
        columns: Sequence[str],
        split_by: str | None = None,
    ) -> DataFrame:
        """Read the given columns, range-partitioned on the integer column ``split_by`` if set."""
        if split_by is None:
            return self._scan(spark, schema, table).select(*columns)
        return self.read_counted(spark, schema, table, columns, split_by)[0]

    def read_counted(
        self,
        spark: SparkSession,
        schema: str,
        table: str,
        columns: Sequence[str],
        split_by: str,
    ) -> tuple[DataFrame, int]:
        """Like :meth:`read`, but also return the row count reported by the database.

        The first and last partition ranges are unbounded, so every row is read exactly once.
        """
        with self._connect(spark) as connection:
            row_count, min_value, max_value = connection.integers(
                f"SELECT COUNT(*), MIN({_quote_identifier(split_by)}), MAX({_quote_identifier(split_by)}) "
                f"FROM {_qualified_name(schema, table)}"
            )
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": min_value,
            "upperBound": max_value + 1,
            "numPartitions": min(self.read_connections, max_value + 1 - min_value),
        }
        return (
            self._scan(spark, schema, table, **partition_options).select(*columns),
            row_count,
        )

    def table_names(self, spark: SparkSession, schema: str) -> list[str]:
        with self._connect(spark) as connection:
            return connection.table_names(schema)

    def replace(
        self, df: DataFrame, schema: str, table: str, key: Sequence[str] = ()
    ) -> None:
        """Atomically replace the table with ``df``, whose rows must be distinct.

        If ``key`` is given, it must be unique and the new table is indexed on it.
        """
        with self._upload(df, schema, key) as (connection, staging_table):
            self._swap_in(connection, staging_table, schema, table, key)

    def upsert(
        self, df: DataFrame, schema: str, table: str, key: Sequence[str]
    ) -> None:
        """Atomically upsert rows with unique keys, creating the schema and table if needed."""
        with self._upload(df, schema, key) as (connection, staging_table):
            if table not in connection.table_names(schema):
                self._swap_in(connection, staging_table, schema, table, key)
                return
            key_columns = [_quote_identifier(name) for name in key]
            columns = [_quote_identifier(name) for name in df.columns]
            value_columns = [column for column in columns if column not in key_columns]
            conditions = [f"t.{column} = b.{column}" for column in key_columns]
            if self._dialect.ignores_trailing_spaces:
                string_keys = [
                    _quote_identifier(name)
                    for name in key
                    if (name, "string") in df.dtypes
                ]
                conditions += [
                    f"LENGTH(t.{column}) = LENGTH(b.{column})" for column in string_keys
                ]
            connection.execute(
                f"MERGE INTO {_qualified_name(schema, table)} t USING {_qualified_name(schema, staging_table)} b "
                f"ON {' AND '.join(conditions)} "
                "WHEN MATCHED THEN "
                f"UPDATE SET {', '.join(f'{column} = b.{column}' for column in value_columns)} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
                f"VALUES ({', '.join(f'b.{column}' for column in columns)})"
            )

    @contextmanager
    def _upload(
        self, df: DataFrame, schema: str, key: Sequence[str]
    ) -> Iterator[tuple[_Connection, str]]:
        """Stage each row exactly once, then yield an open transaction and the staging table name."""
        options = self._options(df.sparkSession)
        row_count, columns_with_nulls = _validate_and_count_rows(df, key)
        encoded_types = {
            name: dtype
            for name, dtype in df.dtypes
            if self._dialect.needs_detours
            and derby.needs_detour(dtype, name in columns_with_nulls)
        }
        staging_df = df.withColumns(
            {c: derby.as_text(df[c], dtype) for c, dtype in encoded_types.items()}
        )
        with self._connect(df.sparkSession) as connection, ExitStack() as cleanup:

            def create_staging_table(table_schema: StructType) -> str:
                name = f"upload_{uuid4().hex}"
                connection.create_table(
                    schema, name, self._definitions(table_schema, key)
                )
                cleanup.callback(connection.discard_table, schema, name)
                return name

            staging_table = create_staging_table(staging_df.schema)
            raw_table = _qualified_name(schema, staging_table)
            writer = staging_df.repartition(
                self.write_connections, *df.columns
            ).write.format("jdbc")
            writer.save(
                mode="append", dbtable=raw_table, batchsize=INSERT_BATCH_SIZE, **options
            )
            # A task lost just after committing is retried, which inserts duplicate rows.
            has_duplicates = connection.integers(
                f"SELECT COUNT(*) FROM {raw_table}"
            ) != [row_count]
            if has_duplicates or encoded_types:
                staging_table = create_staging_table(df.schema)
                select_list = ", ".join(
                    (
                        derby.from_text_sql(_quote_identifier(name), dtype)
                        if name in encoded_types
                        else _quote_identifier(name)
                    )
                    for name, dtype in df.dtypes
                )
                source = (
                    _distinct_sql(raw_table, staging_df)
                    if has_duplicates
                    else raw_table
                )
                connection.execute(
                    f"INSERT INTO {_qualified_name(schema, staging_table)} SELECT {select_list} FROM {source} u"
                )
            yield connection, staging_table
            connection.commit()

    def _swap_in(
        self,
        connection: _Connection,
        staging_table: str,
        schema: str,
        table: str,
        key: Sequence[str],
    ) -> None:
        qualified_staging = _qualified_name(schema, staging_table)
        if key:
            key_columns = ", ".join(map(_quote_identifier, key))
            # In dialects where 'a' = 'a ', a unique index would reject distinct keys.
            index_type = (
                "INDEX" if self._dialect.ignores_trailing_spaces else "UNIQUE INDEX"
            )
            connection.execute(
                f"CREATE {index_type} {staging_table}_key ON {qualified_staging} ({key_columns})"
            )
        if table in connection.table_names(schema):
            connection.execute(f"DROP TABLE {_qualified_name(schema, table)}")
        connection.execute(
            self._dialect.rename.format(qualified_staging, _quote_identifier(table))
        )

    def _definitions(self, table_schema: StructType, key: Sequence[str]) -> list[str]:
        sql_types = {
            "string": self._dialect.text,
            "int": "INTEGER",
            "bigint": "BIGINT",
            "double": "DOUBLE PRECISION",
            "timestamp": self._dialect.instant,
        }
        return [
            f"{_quote_identifier(column.name)} {sql_types[column.dataType.simpleString()]}"
            + (" NOT NULL" if column.name in key else "")
            for column in table_schema
        ]

    def _scan(
        self, spark: SparkSession, schema: str, table: str, **options: object
    ) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            **self._options(spark), fetchsize=FETCH_SIZE
        )
        df = reader.load(dbtable=_qualified_name(schema, table), **options)
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype.startswith("timestamp")
        ]
        if not (timestamp_columns and self._dialect.needs_detours):
            return df
        parts_sql = ", ".join(
            f"{part}({_quote_identifier(name)}) AS {_quote_identifier(f'{part} {i}')}"
            for i, name in enumerate(timestamp_columns)
            for part in derby.TIME_PARTS
        )
        parts_df = reader.load(
            dbtable=f"(SELECT t.*, {parts_sql} FROM {_qualified_name(schema, table)} t) s"
        )
        for i, name in enumerate(timestamp_columns):
            part_columns = [col(f"{part} {i}") for part in derby.TIME_PARTS]
            parts_df = parts_df.withColumn(name, derby.instant_from(part_columns))
        return parts_df.select(df.columns)

    @property
    def _dialect(self) -> _Dialect:
        return next(
            dialect
            for prefix, dialect in _DIALECTS.items()
            if self.url.startswith(prefix)
        )

    def _account(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _options(self, spark: SparkSession) -> dict[str, str]:
        if self._dialect.is_embedded and not is_local_mode(spark):
            raise RuntimeError(
                "executors in other processes cannot see an embedded database; use one that they "
                f"can reach, and name it in {SCRATCH_URL_SETTING} for trial runs"
            )
        return {"url": self.url, "driver": self._dialect.jdbc_class, **self._account()}

    def _connect(self, spark: SparkSession) -> closing[_Connection]:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._account())
        # Only the context class loader can load JARs added with --jars or --packages.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        jdbc_driver = loader.loadClass(self._dialect.jdbc_class).newInstance()
        return closing(_Connection(jdbc_driver.connect(self.url, properties)))


def scratch_database(spark: SparkSession) -> Database:
    """Return a database whose tables can safely be overwritten by trial runs.

    Uses ``spark.annuary.scratch.jdbc.url`` if set, otherwise a new embedded Derby database.
    Derby needs no server, but only works in local mode with a local scratch folder.
    """
    if url := spark.conf.get(SCRATCH_URL_SETTING, None):
        return Database(url)
    # Derby would otherwise leave a log file in the working directory.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    folder = create_scratch_folder(spark, "database").qualified()
    if not folder.startswith("file:"):
        raise RuntimeError(
            f"Derby cannot be kept in {folder}; set {SCRATCH_URL_SETTING}"
        )
    return Database(
        f"jdbc:derby:{folder.removeprefix('file:')};create=true", write_connections=4
    )


class _Connection:
    """A JDBC connection for statements that Spark's JDBC reader and writer don't issue."""

    def __init__(self, jdbc_connection):
        self._jdbc = jdbc_connection
        jdbc_connection.setAutoCommit(False)

    def execute(self, sql: str) -> None:
        with closing(self._jdbc.createStatement()) as statement:
            statement.execute(sql)

    def integers(self, sql: str) -> list[int]:
        """Run an aggregate query and return its single row as integers, with nulls as 0."""
        with closing(self._jdbc.createStatement()) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def table_names(self, schema: str) -> list[str]:
        result = self._jdbc.getMetaData().getTables(None, schema, "%", None)
        rows = _fetch_string_rows(result, "TABLE_SCHEM", "TABLE_NAME")
        return sorted(name for schema_name, name in rows if schema_name == schema)

    def create_table(
        self, schema: str, table: str, column_definitions: Sequence[str]
    ) -> None:
        name = _qualified_name(schema, table)
        if (schema,) not in _fetch_string_rows(
            self._jdbc.getMetaData().getSchemas(), "TABLE_SCHEM"
        ):
            self.execute(f"CREATE SCHEMA {_quote_identifier(schema)}")
        self.execute(f"CREATE TABLE {name} ({', '.join(column_definitions)})")
        self.commit()

    def discard_table(self, schema: str, table: str) -> None:
        """Roll back the current transaction, then drop the table if it exists."""
        self._jdbc.rollback()
        if table in self.table_names(schema):
            self.execute(f"DROP TABLE {_qualified_name(schema, table)}")
        self.commit()

    def commit(self) -> None:
        self._jdbc.commit()

    def close(self) -> None:
        self._jdbc.rollback()
        self._jdbc.close()


def _validate_and_count_rows(
    df: DataFrame, key: Sequence[str]
) -> tuple[int, list[str]]:
    """Return the row count and the columns containing nulls. Raise on null or duplicate keys."""
    key_count_expr = count_distinct(*key) if key else count("*")
    row_count, key_count, *non_null_counts = df.agg(
        count("*"), key_count_expr, *map(count, df.columns)
    ).first()
    if key_count < row_count:
        raise ValueError(f"{row_count - key_count} rows have a null or duplicate key")
    return row_count, [
        name for name, n in zip(df.columns, non_null_counts) if n < row_count
    ]


def _distinct_sql(table: str, df: DataFrame) -> str:
    """Build a subquery that deduplicates the table.

    String lengths are included so values that differ only in trailing spaces stay distinct.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    lengths_sql = "".join(
        f', LENGTH({_quote_identifier(name)}) AS "length {i}"'
        for i, name in enumerate(string_columns)
    )
    return f"(SELECT DISTINCT t.*{lengths_sql} FROM {table} t)"


def _fetch_string_rows(result, *columns: str) -> list[tuple[str, ...]]:
    rows = []
    with closing(result):
        while result.next():
            rows.append(tuple(result.getString(column) for column in columns))
    return rows


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _qualified_name(schema: str, table: str) -> str:
    if not schema:
        raise ValueError("a database schema is required")
    return f"{_quote_identifier(schema)}.{_quote_identifier(table)}"
