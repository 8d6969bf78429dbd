"""Read and write relational database tables through Spark's JDBC source.

The connection comes from the session's ``spark.closebell.jdbc.url``, ``.user`` and ``.password``
settings, and the JDBC driver jar must be on Spark's classpath. Without a URL, a local-mode session
falls back to the embedded Derby that ships with Spark, which other processes cannot access.
"""

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.schemas import TableSpec
from closebell.session import is_local_mode
from closebell.sources.scratch import staged, temporary_folder

SETTINGS_PREFIX = "spark.closebell.jdbc."
SETTING_NAMES = ("url", "user", "password")
PAGE_ROWS = 1000
DEFAULT_CONNECTIONS = 4
ID_COLUMN = "id BIGINT GENERATED BY DEFAULT AS IDENTITY"

DateSpan = tuple[dt.date, dt.date]


class Database:
    """Creates, appends to and reads tables declared by a :class:`TableSpec`."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        credentials: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}connections", str(DEFAULT_CONNECTIONS))
        )
        self._options = {"url": url, **(credentials or {})}

    @staticmethod
    def from_settings(spark: SparkSession) -> "Database":
        """Build a :class:`Database` from the session's JDBC settings."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None) for name in SETTING_NAMES
        }
        if not (url := settings.pop("url")):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to the database's JDBC address."
            )
        return Database(
            spark, url, {name: value for name, value in settings.items() if value}
        )

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the database catalog."""
        with closing(self._connect(self._options["url"])) as connection:
            metadata = connection.getMetaData()
            name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            # getTables takes LIKE patterns, where "_" is a wildcard, so check for an exact match.
            tables = metadata.getTables(None, *name.split("."), None)
            while tables.next():
                if (
                    f"{tables.getString('TABLE_SCHEM')}.{tables.getString('TABLE_NAME')}"
                    == name
                ):
                    return True
        return False

    def create(self, spec: TableSpec) -> None:
        """Create the table with its types, length limits and unique key if it doesn't exist."""
        if not self.has_table(spec):
            self._execute(*self.create_commands(spec))

    def create_commands(self, spec: TableSpec) -> list[str]:
        """Return the DDL statements that create the table and its database schema."""
        definitions = [self._column(spec, name) for name in spec.data_columns]
        if "id" in spec.columns:
            definitions.insert(0, f"{ID_COLUMN} PRIMARY KEY")
        if spec.key:
            definitions.append(f"UNIQUE ({', '.join(_date_first_key(spec))})")
        return [
            f"CREATE SCHEMA IF NOT EXISTS {spec.name.partition('.')[0]}",
            f"CREATE TABLE {spec.name} ({', '.join(definitions)})",
        ]

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Insert rows atomically, matching columns by name, and return the row count.

        Spark's connections commit separately, so rows are written to a staging table and then
        copied with a single INSERT. Omitted columns get their defaults.
        """
        defaults = {name: F.expr(value) for name, value in spec.defaults.items()}
        filled_df = df.withColumns(
            {name: defaults[name] for name in defaults.keys() - df.columns}
        )
        columns = {
            name: spec.columns[name]
            for name in spec.data_columns
            if name in filled_df.columns
        }
        staging_name = f"{spec.name}_{uuid.uuid4().hex}"
        staging_spec = replace(
            spec, name=staging_name, columns={**columns, "row_no": "bigint"}, key=()
        )
        numbered_df = filled_df.select(
            *columns, F.monotonically_increasing_id().alias("row_no")
        )
        with staged(numbered_df, F.count(F.lit(1))) as (batch_df, (row_count,)):
            if not row_count:
                return 0
            self._execute(*self.create_commands(staging_spec))
            try:
                self._fill(
                    staging_spec,
                    batch_df.sortWithinPartitions(*_date_first_key(spec), "row_no"),
                )
                source, column_list = staging_spec.name, ", ".join(columns)
                # Deduplicate if a task was retried after committing and wrote its rows twice.
                if int(self.totals(staging_spec, "COUNT(*)")[0]) != row_count:
                    source = f"(SELECT DISTINCT * FROM {staging_spec.name}) AS once"
                self._execute(
                    f"INSERT INTO {spec.name} ({column_list}) SELECT {column_list} FROM {source}"
                )
            finally:
                self._execute(f"DROP TABLE {staging_spec.name}")
        return row_count

    def totals(self, spec: TableSpec, *aggregates: str) -> list[str | None]:
        """Compute SQL aggregates over the whole table in the database, returned as strings."""
        with closing(self._connect(self._options["url"])) as connection:
            query = f"SELECT {', '.join(aggregates)} FROM {spec.name}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [result.getString(index + 1) for index in range(len(aggregates))]

    def read(self, spec: TableSpec, date_range: DateSpan | None = None) -> DataFrame:
        """Read the whole table or a date range, partitioning the read by date where possible."""
        # Disable pushdown of other filters, since the database may compare strings less strictly.
        options = {
            "dbtable": spec.name,
            "fetchsize": PAGE_ROWS,
            "pushDownPredicate": False,
        }
        if spec.period and (date_range := date_range or self._dates(spec)):
            date_column, (start, end) = spec.partition_by, date_range
            query = f"SELECT * FROM {spec.name} WHERE {date_column} BETWEEN '{start}' AND '{end}'"
            options |= {
                "dbtable": f"({query}) AS wanted",
                "partitionColumn": date_column,
                "lowerBound": str(start),
                "upperBound": str(end),
                "numPartitions": self.connections,
            }
        reader = self.spark.read.format("jdbc").options(**self._options, **options)
        return reader.load(preferTimestampNTZ=True).select(
            *(
                F.col(name).cast(spec.columns[name]).alias(name)
                for name in spec.data_columns
            )
        )

    def read_recent(
        self, spec: TableSpec, days: int, as_of: dt.date | None = None
    ) -> DataFrame:
        """Read the ``days`` days up to ``as_of``, which defaults to the table's latest date."""
        if as_of is None and (date_range := self._dates(spec)):
            as_of = date_range[1]
        return self.read(spec, as_of and (as_of - dt.timedelta(days=days), as_of))

    def _dates(self, spec: TableSpec) -> DateSpan | None:
        min_date, max_date = self.totals(
            spec, f"MIN({spec.partition_by})", f"MAX({spec.partition_by})"
        )
        return min_date and (
            dt.date.fromisoformat(min_date),
            dt.date.fromisoformat(max_date),
        )

    def _fill(self, spec: TableSpec, df: DataFrame) -> None:
        writer = df.write.format("jdbc").mode("append").options(**self._options)
        writer.save(
            dbtable=spec.name, batchsize=PAGE_ROWS, numPartitions=self.connections
        )

    def _execute(self, *statements: str) -> None:
        with closing(self._connect(self._options["url"])) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _column(self, spec: TableSpec, name: str) -> str:
        sql_type = spec.columns[name].removesuffix("_ntz").upper()
        if sql_type == "STRING":
            sql_type = self._text_type(spec.max_lengths.get(name))
        return f"{name} {sql_type}{' NOT NULL' if name in (*spec.key, *spec.required) else ''}"

    def _text_type(self, max_length: int | None) -> str:
        return f"VARCHAR({max_length})" if max_length else "TEXT"

    def _connect(self, url: str) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name in self._options.keys() - {"url"}:
            properties.setProperty(name, self._options[name])
        return java.sql.DriverManager.getConnection(url, properties)


class EmbeddedDatabase(Database):
    """A new in-process Derby database for trial runs and tests.

    It is stored in ``folder`` if that is a local path, and otherwise in memory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        scheme, _, path = folder.rpartition(":")
        self._on_disk = scheme in ("", "file")
        self._address = (
            f"jdbc:derby:{'directory' if self._on_disk else 'memory'}:{path}"
        )
        super().__init__(spark, self._address)
        # Stop Derby from writing a log file to the working directory. Errors are still raised.
        spark.sparkContext._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        self._connect(f"{self._address};create=true").close()

    def close(self) -> None:
        """Release the database's files or memory. Derby signals success with an exception."""
        with suppress(Py4JJavaError):
            self._connect(
                f"{self._address};{'shutdown' if self._on_disk else 'drop'}=true"
            )

    def create_commands(self, spec: TableSpec) -> list[str]:
        # Derby ignores trailing spaces in comparisons, so the unique key includes string lengths.
        length_columns = {
            f"{name}_length": name
            for name in spec.key
            if spec.columns[name] == "string"
        }
        definitions = [self._column(spec, name) for name in spec.data_columns]
        definitions += [ID_COLUMN] if "id" in spec.columns else []
        definitions += [
            f"{length_column} GENERATED ALWAYS AS (LENGTH({name}))"
            for length_column, name in length_columns.items()
        ]
        if spec.key:
            definitions.append(
                f"UNIQUE ({', '.join([*_date_first_key(spec), *length_columns])})"
            )
        return [f"CREATE TABLE {spec.name} ({', '.join(definitions)})"]

    def _text_type(self, max_length: int | None) -> str:
        # Derby measures length in UTF-16 code units, and one character can take two.
        return f"VARCHAR({2 * max_length})" if max_length else "CLOB"


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded one in local mode."""
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
        yield Database.from_settings(spark)
    else:
        with temporary_folder(spark) as folder, closing(
            EmbeddedDatabase(spark, folder)
        ) as db:
            yield db


def _date_first_key(spec: TableSpec) -> list[str]:
    """Return the key columns with the date first, so the index also serves date range scans."""
    return sorted(spec.key, key=lambda name: name != spec.partition_by)
