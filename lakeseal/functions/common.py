"""Expression helpers shared by jobs and reports."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_json,
    lit,
    octet_length,
    sha2,
    transform,
)

ColumnOrName = Column | str


def count_where(condition: str) -> Column:
    """Count the rows in a group that match a SQL condition."""
    return expr(f"count_if({condition})")


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))


def digest(col: ColumnOrName) -> Column:
    """Return the SHA-256 hash as lowercase hex."""
    return sha2(col, 256)


def byte_count(col: ColumnOrName) -> Column:
    """Return the byte length of binary data or UTF-8 text as a bigint."""
    return octet_length(col).cast("bigint")


def bind_once(col: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``col``, evaluating ``col`` only once however often it is referenced."""
    return transform(array(col), func)[0]


def parse_json_map(col: ColumnOrName) -> Column:
    """Parse a JSON object into a map, returning null for any other input.

    A map is used because its keys are case-sensitive, unlike struct field names.
    """
    return from_json(col, "map<string,string>", {"allowSingleQuotes": "false"})


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a ``timestamp_ntz`` literal, ignoring the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it is the same across rows and task retries."""
    return timestamp_literal(datetime.now(UTC))


def any_of(conditions: Sequence[str]) -> str:
    """Join SQL conditions with OR in a balanced tree, so long lists are not too deep to plan."""
    if len(conditions) <= 1:
        return f"({conditions[0]})" if conditions else "false"
    middle = len(conditions) // 2
    return f"({any_of(conditions[:middle])} OR {any_of(conditions[middle:])})"


def sql_string_literal(text: str) -> str:
    """Hex-encode text as a SQL string constant, independent of the session's escape settings."""
    return f"string(x'{text.encode().hex()}')"
