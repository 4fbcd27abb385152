"""A read-only SQLite data source, split into rowid ranges.

Every executor opens the same file (it must be on storage all of them see)
in read-only mode and reads its own rowid range, so a large database file is
read in parallel, and hands rows to Spark as Arrow batches.  Values are coerced to the declared schema; a value that
does not fit its column reads as NULL.
"""

from __future__ import annotations

import sqlite3
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StructType

_DEFAULT_ROWS_PER_PARTITION = 1_000_000
# Rows per Arrow batch handed to Spark.
_BATCH_ROWS = 50_000


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low, self.high = low, high


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options.get("table", "countme_totals")
        self.rows_per_partition = int(options.get(
            "rowsPerPartition", _DEFAULT_ROWS_PER_PARTITION))
        self.schema = schema

    def partitions(self):
        with _connect(self.path) as con:
            low, high = con.execute(
                f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if low is None:
            return [RowidRange(0, -1)]
        step = self.rows_per_partition
        return [RowidRange(a, min(a + step - 1, high))
                for a in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        import pyarrow as pa

        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        kinds = [isinstance(f.dataType, LongType) for f in self.schema.fields]
        types = [pa.int64() if k else pa.string() for k in kinds]
        names = [f.name for f in self.schema.fields]
        con = _connect(self.path)
        try:
            cur = con.execute(
                f"SELECT {cols} FROM {_quote(self.table)} "
                "WHERE rowid BETWEEN ? AND ?", (partition.low, partition.high))
            while True:
                rows = cur.fetchmany(_BATCH_ROWS)
                if not rows:
                    break
                try:
                    columns = [pa.array([_coerce(r[i], k) for r in rows], type=t)
                               for i, (k, t) in enumerate(zip(kinds, types))]
                except ValueError as misfit:
                    raise ValueError(f"table {self.table}: {misfit}") from None
                yield pa.RecordBatch.from_arrays(columns, names=names)
        finally:
            con.close()


def _coerce(value, is_long: bool):
    """A stored value as its column's type. SQLite lets a column hold anything,
    so a value that doesn't fit is an error and not a silent NULL."""
    if value is None:
        return None
    if is_long:
        try:
            number = int(value)
        except (ValueError, OverflowError):
            number = None
        if number is None or not -(1 << 63) <= number < (1 << 63) or (isinstance(value, float) and number != value):
            raise ValueError(f"not a whole number of 64 bits: {value!r}")
        return number
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return str(value)


class SqliteDataSource(DataSource):
    """``spark.read.format("sqlite").option("path", p).option("table", t)``."""

    @classmethod
    def name(cls):
        return "sqlite"

    def schema(self):
        raise ValueError("the sqlite source needs a declared schema")

    def reader(self, schema: StructType):
        return SqliteReader(self.options, schema)


_registered: set[int] = set()
# Executors need no copy of this package: the reader travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    key = id(spark)
    if key not in _registered:
        spark.dataSource.register(SqliteDataSource)
        _registered.add(key)
