"""Validate rows against the schemas of the stored tables."""

from __future__ import annotations

from functools import cache
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    forall,
    inline,
    lit,
    map_entries,
    map_values,
    transform,
    transform_keys,
    transform_values,
    when,
)

from threadmill.functions import strict_json as js
from threadmill.functions.expressions import bind, pushdown_barrier
from threadmill.functions.times import parse_time
from threadmill.schemas import TABLES, Field, Table

REJECTED_ROW_SCHEMA = (
    "row_id bigint, table_name string, bad_fields string, payload string"
)
WIDE_INTEGER_SCHEMA = "row_id bigint, table_name string, conversation_id string, field string, value string, payload string"
WHOLE_ROW = "*"


class SchemaError(ValueError):
    """Raised when a column is missing or has the wrong type."""


def validate_staged_rows(
    staged_df: DataFrame, tables: dict[str, Table] = TABLES
) -> DataFrame:
    """Validate each JSON ``payload`` staged by an external tool against the target table in ``table_name``.

    Adds ``bad_fields`` (sorted and comma-separated, or ``*`` for an unknown table or a non-object payload),
    ``is_valid`` and the parsed payload as ``values``.
    """
    field_names = dict.fromkeys(
        field.name for table in tables.values() for field in table.fields
    )
    schema = ", ".join(f"{name} string" for name in field_names)
    values = col("values")

    @cache
    def get_name_if_invalid(field: Field) -> Column:
        value = values[field.name]
        is_valid = when(value.isNull(), not field.required).otherwise(
            _matches_field_type(value, field)
        )
        return when(is_valid, None).otherwise(field.name)

    bad_fields = when(values.isNull(), WHOLE_ROW)
    for table in tables.values():
        invalid_names = map(
            get_name_if_invalid, sorted(table.fields, key=lambda field: field.name)
        )
        bad_fields = bad_fields.when(
            col("table_name") == table.name, concat_ws(",", *invalid_names)
        )
    return (
        staged_df.withColumn(
            "values",
            pushdown_barrier(
                bind(js.parse(col("payload")), lambda row: js.fields(row, schema))
            ),
        )
        .withColumn("bad_fields", bad_fields.otherwise(WHOLE_ROW))
        .withColumn("is_valid", col("bad_fields") == "")
    )


def select_valid_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows for ``table``, cast to its schema, with their ``row_id``. See :func:`wide_integers`."""
    valid_df = validated_df.filter((col("table_name") == table.name) & col("is_valid"))
    return valid_df.select(
        "row_id",
        *(
            _cast_to_field_type(col("values")[f.name], f).alias(f.name)
            for f in table.fields
        ),
    )


def wide_integers(validated_df: DataFrame) -> DataFrame:
    """Return one row per 64-bit integer overflow in the valid rows, with the original ``value`` and ``payload``.

    The typed row holds the clamped value. ``field`` is a name such as ``order_index`` or ``span.start``.
    """

    def build_integer_entries(table: Table, field: Field) -> Column:
        value = col("values")[field.name]
        values_by_name = create_map(lit(field.name), value)
        if field.kind == "offsets":
            values_by_name = transform_keys(
                js.members(value), lambda key, _: concat(lit(f"{field.name}."), key)
            )
        return when(col("table_name") == table.name, map_entries(values_by_name))

    integer_fields = [
        (table, f)
        for table in TABLES.values()
        for f in table.fields
        if f.kind in ("integer", "offsets")
    ]
    entries = flatten(
        array_compact(array(*starmap(build_integer_entries, integer_fields)))
    )
    exploded_df = validated_df.filter("is_valid").select(
        "*", inline(entries).alias("field", "value")
    )
    numeral = js.numeral(col("value"))
    conversation_id = js.as_string(col("values.conversation_id"))
    return exploded_df.filter(
        numeral.isNotNull() & _try_cast_bigint(numeral).isNull()
    ).select(
        "row_id",
        "table_name",
        conversation_id.alias("conversation_id"),
        "field",
        numeral.alias("value"),
        "payload",
    )


def parse_valid_staged_rows(staged_df: DataFrame, table: Table) -> DataFrame:
    """Return :func:`select_valid_rows` for one table, without parsing the rows staged for other tables."""
    table_df = staged_df.filter(col("table_name") == table.name)
    return select_valid_rows(validate_staged_rows(table_df, {table.name: table}), table)


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~col("is_valid")).select(
        "row_id", "table_name", "bad_fields", "payload"
    )


def require_columns(df: DataFrame, table: Table) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing a required column or has a column of the wrong type."""
    column_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {column_types.get(field.name, 'missing')}, not {field.spark_type}"
        for field in table.stored_fields
        if column_types.get(field.name, None if field.required else field.spark_type)
        != field.spark_type
    ]
    if errors:
        raise SchemaError(
            f"The rows do not fit the {table.name} table: {'; '.join(errors)}."
        )


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select exactly the table's columns from ``df``. A null or disallowed value in a required field fails the job.

    Values are validated inline, so a write needs no extra pass and never commits an invalid row.
    """
    require_columns(df, table)

    def build_validated_expr(field: Field) -> str:
        name = field.name
        if name not in df.columns:
            return f"CAST(NULL AS {field.spark_type})"
        if not field.required:
            return name
        predicate = (
            f"IN ({', '.join(map(repr, field.allowed))})"
            if field.allowed
            else "IS NOT NULL"
        )
        error_message = (
            f"format_string('{table.name}.{name} cannot be %s', string({name}))"
        )
        return f"IF({name} {predicate}, {name}, raise_error({error_message}))"

    return df.selectExpr(
        *(
            f"{build_validated_expr(field)} AS {field.name}"
            for field in table.stored_fields
        )
    )


def _matches_field_type(value: Column, field: Field) -> Column:
    match field.kind:
        case "text":
            return (
                js.as_string(value).isin(*field.allowed)
                if field.allowed
                else js.is_string(value)
            )
        case "integer":
            return _is_whole_number(value)
        case "object":
            return js.is_object(value)
        case "offsets":
            return forall(
                map_values(js.members(value)),
                lambda offset: offset.isNull() | _is_whole_number(offset),
            )
        case "texts":
            return forall(js.elements(value), js.is_string)
        case "anything":
            return lit(True)
    return _cast_to_field_type(value, field).isNotNull()


def _cast_to_field_type(value: Column, field: Field) -> Column:
    match field.kind:
        case "text":
            return js.as_string(value)
        case "integer":
            return _as_integer(value)
        case "number":
            return js.numeral(value).cast("double")
        case "time":
            return parse_time(js.as_number(value), js.as_string(value))
        case "object":
            return js.as_text_map(value)
        case "offsets":
            return transform_values(
                js.members(value), lambda _, offset: _as_integer(offset)
            )
        case "texts":
            return transform(js.elements(value), js.as_string)
    return js.as_text(value)


def _is_whole_number(value: Column) -> Column:
    number = js.numeral(value).cast("double")
    return (number % 1 == 0) | (F.abs(number) == float("inf"))


def _as_integer(value: Column) -> Column:
    """Cast to bigint, clamping on overflow because validation does not check the range."""
    numeral = js.numeral(value)
    nearest_bound = when(numeral.startswith("-"), -(2**63)).when(
        numeral.isNotNull(), 2**63 - 1
    )
    return coalesce(_try_cast_bigint(numeral), nearest_bound)


def _try_cast_bigint(numeral: Column) -> Column:
    return numeral.try_cast("decimal(38,0)").try_cast("bigint")
