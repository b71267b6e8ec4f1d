"""Strict parsing of JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_json_object(
    df: DataFrame, name: str, json_text: Column, fields_ddl: str
) -> DataFrame:
    """Parse `json_text` into struct column `name`; null unless it is one valid JSON object matching `fields_ddl`.

    `from_json` stops after the first value and ignores trailing content. To detect that content, the text is wrapped
    in an array with its checksum as the second element. The checksum is only recovered if nothing lies between them.
    """
    checksum = xxhash64(json_text).cast("string")
    wrapped = concat(
        lit('{"items":['), json_text, lit(',{"_checksum":"'), checksum, lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items ARRAY<STRUCT<{fields_ddl}, _checksum STRING>>, damaged STRING",
        _STRICT_JSON_OPTIONS,
    )
    items = col(f"{name}.items")
    is_valid = (
        isnull(f"{name}.damaged")
        & (array_size(items) == 2)
        & (get(items, 1)["_checksum"] == checksum)
    )
    return df.withColumn(name, parsed).withColumn(name, when(is_valid, get(items, 0)))


def holds_number_or_null(member: Column) -> Column:
    """Check whether a VARIANT member is a JSON number or JSON null. Strings that look like either do not count."""
    return schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")


def as_text(member: Column) -> Column:
    """Cast a VARIANT member to string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_number(member: Column) -> Column:
    """Cast a VARIANT member to double if it is a JSON number, otherwise return null."""
    return when(holds_number_or_null(member), member.try_cast("double"))


def as_integer(member: Column) -> Column:
    """Cast a VARIANT member to long if it is a JSON number with no fraction or exponent, otherwise return null."""
    return when(schema_of_variant(member) == "BIGINT", member.try_cast("long"))
