"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types.

    Extra columns are dropped. A missing column or a failed cast raises an error, whether or not
    the session is in ANSI mode.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in schema.fieldNames() if name not in actual_types]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *(
            field.name if actual_types[field.name] == field.dataType else _cast(field)
            for field in schema
        )
    )


def _cast(field: StructField) -> Column:
    value = F.col(field.name)
    cast_error = F.raise_error(
        f"a value of {field.name} is no {field.dataType.simpleString()}"
    )
    cast_value = F.coalesce(value.try_cast(field.dataType), cast_error)
    return F.when(value.isNotNull(), cast_value).alias(field.name)
