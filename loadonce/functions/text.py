"""Column expressions over text, all evaluated inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters above U+FFFF: a Java regex over code points.
ASTRAL = r"[\x{10000}-\x{10FFFF}]"

# What follows "password=" up to the next '&', ';', white space or the end.
PASSWORD_VALUE = r"(?i)(password=)[^&;\s]*"


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as a JDBC/JVM string reports it.

    ``F.length`` counts code points, so a character above U+FFFF counts 1 there
    but 2 here.  Null stays null.  Text of one byte a character has none of
    those, and is not searched for them.
    """
    above = F.length(F.regexp_replace(c, r"[^\x{10000}-\x{10FFFF}]", ""))
    return F.when(F.octet_length(c) == F.length(c), F.length(c)).otherwise(F.length(c) + above).cast("int")


def code_points(c: Column) -> Column:
    """Number of Unicode code points (a combining mark counts as one)."""
    return F.length(c).cast("int")


def has_astral(c: Column) -> Column:
    """True when the string holds at least one character above U+FFFF."""
    return c.rlike(ASTRAL)


def redact_passwords(c: Column) -> Column:
    """Replace every value following ``password=`` (any case) with ``***``."""
    return F.regexp_replace(c, PASSWORD_VALUE, "$1***")


def has_password(c: Column) -> Column:
    return F.lower(c).contains("password=")


def first_line(c: Column) -> Column:
    """Text before the first line break (LF, CRLF or CR)."""
    return F.regexp_extract(c, r"^([^\r\n]*)", 1)


def error_class(c: Column) -> Column:
    """Class named on an error's first line: text up to the first colon, trimmed."""
    return strip(F.substring_index(first_line(c), ":", 1))


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold(c: Column) -> Column:
    """Strip surrounding white space and lower-case, for comparing names loosely."""
    return F.lower(strip(c))
