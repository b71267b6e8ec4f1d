"""Missing-value detection and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

# Strings that represent null in the trip files. Matching is exact: "na" and " " are not treated as missing.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_missing(schema: StructType, *columns: str) -> Column:
    """Check whether any of the given columns is null, NaN or a missing-value marker. Never returns null."""
    # Use a single SQL expression: building hundreds of literals call by call takes longer than running a small job.
    predicates = []
    for name in columns:
        predicates.append(f"`{name}` IS NULL")
        if isinstance(schema[name].dataType, StringType):
            predicates.append(
                f"octet_length(`{name}`) <= {_MAX_MARKER_LENGTH} AND `{name}` IN {MISSING_MARKERS}"
            )
        elif isinstance(schema[name].dataType, DoubleType | FloatType):
            predicates.append(f"isnan(`{name}`)")
    return expr(" OR ".join(predicates))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or null if invalid. A plain cast also accepts " 1", "1d" and "Infinity"."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
