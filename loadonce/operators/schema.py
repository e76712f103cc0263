"""Which Spark types a load can store, and how they travel through a SQL table.

Every supported column is turned into a plain storage value by a Spark
expression before it leaves the JVM, and turned back by another expression
after a read, so the Python writer only ever sees integers, doubles, strings
and bytes.  Tables without array types hold arrays as JSON text.

| Spark type      | declared SQL type | stored as                          |
| --------------- | ----------------- | ---------------------------------- |
| tinyint         | TINYINT           | integer                            |
| smallint        | SMALLINT          | integer                            |
| int             | INTEGER           | integer                            |
| bigint          | BIGINT            | integer                            |
| float           | FLOAT             | double; NaN as the text ``NaN``    |
| double          | DOUBLE            | double; NaN as the text ``NaN``    |
| boolean         | BOOLEAN           | integer 0 / 1                      |
| string          | TEXT              | text                               |
| binary          | BLOB              | bytes                              |
| timestamp       | TIMESTAMP         | integer microseconds since epoch   |
| timestamp_ntz   | TIMESTAMP_NTZ     | text ``yyyy-MM-dd HH:mm:ss[.f]``   |
| date            | DATE              | integer days since epoch           |
| decimal(p,s)    | DECIMAL_TEXT(p,s) | text, exact                        |
| array<e>        | ARRAY_<E>         | JSON text of the encoded elements  |
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnsupportedColumn(TypeError):
    """A column's type cannot be stored; raised before any row is written."""


_SCALARS: dict[type, str] = {
    T.ByteType: "TINYINT",
    T.ShortType: "SMALLINT",
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.FloatType: "FLOAT",
    T.DoubleType: "DOUBLE",
    T.BooleanType: "BOOLEAN",
    T.StringType: "TEXT",
    T.BinaryType: "BLOB",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP_NTZ",
    T.DateType: "DATE",
}


def _is_scalar(dt: T.DataType) -> bool:
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return True
    return type(dt) in _SCALARS or isinstance(dt, T.DecimalType)


def is_supported(dt: T.DataType) -> bool:
    """Scalars of the table above, and arrays of them."""
    if isinstance(dt, T.ArrayType):
        return _is_scalar(dt.elementType)
    return _is_scalar(dt)


def check_schema(schema: T.StructType) -> None:
    """Refuse a schema holding any column the loader cannot store, naming it."""
    bad = [f"{f.name} ({f.dataType.simpleString()})" for f in schema.fields if not is_supported(f.dataType)]
    if bad:
        raise UnsupportedColumn("cannot store column(s) " + ", ".join(bad) + "; supported are numbers, boolean, "
                                "string, binary, timestamp, timestamp_ntz, date, decimal and arrays of these")


def sql_type(dt: T.DataType) -> str:
    """Declared SQL type for a column of a table without array types."""
    if isinstance(dt, T.ArrayType):
        return "ARRAY_" + sql_type(dt.elementType)
    if isinstance(dt, T.DecimalType):
        # The name holds TEXT so that SQLite gives the column text affinity and
        # never rounds the value through a double.
        return f"DECIMAL_TEXT({dt.precision},{dt.scale})"
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return "TEXT"
    if type(dt) in _SCALARS:
        return _SCALARS[type(dt)]
    raise UnsupportedColumn(dt.simpleString())


_DECIMAL = re.compile(r"^(?:DECIMAL_TEXT|DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$")
_BY_NAME = {v: k for k, v in _SCALARS.items()}
_ALIASES = {"INT": T.IntegerType, "REAL": T.FloatType, "FLOAT8": T.DoubleType, "DOUBLE PRECISION": T.DoubleType,
            "VARCHAR": T.StringType, "CLOB": T.StringType, "BOOL": T.BooleanType}


def spark_type(declared: str) -> T.DataType:
    """Spark type of a column declared with :func:`sql_type` (or a common alias)."""
    name = declared.strip().upper()
    if name.startswith("ARRAY_"):
        return T.ArrayType(spark_type(name[len("ARRAY_"):]), True)
    m = _DECIMAL.match(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2) or 0))
    base = re.sub(r"\s*\(.*\)$", "", name)
    cls = _BY_NAME.get(base) or _ALIASES.get(base)
    if cls is None:
        return T.StringType()
    return cls()


# --- encoding -----------------------------------------------------------------


def _enc_scalar(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dt, T.TimestampNTZType):
        return c.cast("string")  # unlike date_format, not by way of the session's time zone
    if isinstance(dt, T.DateType):
        return F.unix_date(c)
    if isinstance(dt, T.DecimalType):
        return c.cast("string")
    if isinstance(dt, T.BooleanType):
        return c.cast("int")
    return c


def _elem_needs_encoding(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType, T.DecimalType, T.BinaryType))


def _enc_elem(x: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.BinaryType):
        return F.base64(x)
    return _enc_scalar(x, dt)


def encode_column(c: Column, name: str, dt: T.DataType) -> Column:
    if isinstance(dt, T.ArrayType):
        et = dt.elementType
        if _elem_needs_encoding(et):
            c = F.transform(c, lambda x: _enc_elem(x, et))
        return F.to_json(c)
    return _enc_scalar(c, dt)


def encode(df: DataFrame) -> DataFrame:
    """Project every column to its storage value, keeping names and order."""
    check_schema(df.schema)
    return df.select([encode_column(F.col(f"`{f.name}`"), f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def as_is(dt: T.DataType, native: bool, arrays: bool) -> bool:
    """Whether a database with ``native`` values, and perhaps ``arrays``, stores a column of ``dt`` without encoding it."""
    return native and (arrays or not isinstance(dt, T.ArrayType))


def stored_column(c: Column, dt: T.DataType, native: bool, arrays: bool) -> Column:
    return c if as_is(dt, native, arrays) else encode_column(c, "", dt)


# Standard SQL types for databases that take values as such, spelled as PostgreSQL accepts them.
_NATIVE: dict[type, str] = {
    T.ByteType: "SMALLINT", T.ShortType: "SMALLINT", T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.FloatType: "REAL",
    T.DoubleType: "DOUBLE PRECISION", T.BooleanType: "BOOLEAN", T.StringType: "TEXT", T.BinaryType: "BYTEA",
    T.TimestampType: "TIMESTAMP WITH TIME ZONE", T.TimestampNTZType: "TIMESTAMP", T.DateType: "DATE",
}


def declared_type(dt: T.DataType, native: bool, arrays: bool) -> str:
    """SQL type to declare a column of ``dt`` with."""
    if not native:
        return sql_type(dt)
    if isinstance(dt, T.ArrayType):
        return declared_type(dt.elementType, native, arrays) + "[]" if arrays else "TEXT"
    if isinstance(dt, T.DecimalType):
        return f"NUMERIC({dt.precision},{dt.scale})"
    return _NATIVE.get(type(dt), "TEXT")


# --- decoding -----------------------------------------------------------------


def _dec_scalar(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampType):
        return F.timestamp_micros(c.cast("bigint"))
    if isinstance(dt, T.TimestampNTZType):
        return c.cast("timestamp_ntz")
    if isinstance(dt, T.DateType):
        return F.date_from_unix_date(c.cast("int"))
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("boolean")
    return c.cast(dt)


def _json_elem_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, (T.TimestampType,)):
        return T.LongType()
    if isinstance(dt, (T.TimestampNTZType, T.DecimalType, T.BinaryType)):
        return T.StringType()
    if isinstance(dt, T.DateType):
        return T.IntegerType()
    return dt


def decode_column(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.ArrayType):
        et = dt.elementType
        arr = F.from_json(c, T.ArrayType(_json_elem_type(et), True))
        if _elem_needs_encoding(et):
            if isinstance(et, T.BinaryType):
                return F.transform(arr, lambda x: F.unbase64(x))
            return F.transform(arr, lambda x: _dec_scalar(x, et))
        return arr
    return _dec_scalar(c, dt)


def decode(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn storage values read from a table back into ``schema``'s types.

    Columns are matched by name without regard to case; the result has
    ``schema``'s names and order.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise KeyError(f"column {f.name} not in table columns {df.columns}")
        cols.append(decode_column(F.col(f"`{src}`"), f.dataType).alias(f.name))
    return df.select(cols)


@dataclass(frozen=True)
class ColumnMatch:
    """Source column ``source`` is stored in target column ``target``."""

    source: str
    target: str


def match_columns(source: list[str], target: list[str], case_sensitive: bool = False) -> list[ColumnMatch]:
    """Match the DataFrame's columns to the target's by name.

    Without case sensitivity, ``Id`` in the DataFrame fills ``ID`` in the table.
    A source column with no target column is an error; target columns the
    DataFrame lacks are left to the table's default (normally NULL).
    """
    if case_sensitive:
        index = {t: t for t in target}
        key = str
    else:
        index = {}
        for t in target:
            if t.lower() in index:
                raise ValueError(f"target has columns differing only by case: {t}")
            index[t.lower()] = t
        key = str.lower
    out, missing = [], []
    for s in source:
        t = index.get(key(s))
        if t is None:
            missing.append(s)
        else:
            out.append(ColumnMatch(s, t))
    if missing:
        raise ValueError(f"target table has no column for {missing}; target columns are {target}")
    return out
