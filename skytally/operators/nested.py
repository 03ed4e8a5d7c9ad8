"""Schema-driven transformations of arbitrarily nested columns, each applied as a single projection."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from skytally.functions.text import whole_number


def flatten_structs(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    prefix: str = "",
    separator: str = "_",
) -> DataFrame:
    """Flatten ``columns`` (default: all) into one column per leaf field, named by ``prefix`` and the field path.

    Arrays and maps are treated as leaves and left intact. A null struct yields null for all its leaf fields.
    """
    selected_columns = _resolve_columns(df, columns)
    leaves = []
    for field in df.schema:
        if field.name in selected_columns:
            path = [prefix, field.name] if prefix else [field.name]
            leaves += _iter_leaves(_top_level_column(field.name), field.dataType, path)
        else:
            leaves.append(([field.name], _top_level_column(field.name)))
    names = [separator.join(path) for path, _ in leaves]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Separator {separator!r} gives several fields the same name: {duplicate_names}"
        )
    return df.select(*(leaf.alias(name) for name, (_, leaf) in zip(names, leaves)))


def cast_leaves(
    df: DataFrame,
    target_type: DataType,
    default: object,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Cast each leaf of ``columns`` (default: all) to ``target_type``, using ``default`` for nulls and failed casts.

    Nesting is preserved, and null structs, arrays and maps stay null. A string is cast to an integer only if it
    consists of digits, so '12.7' gets the default instead of being truncated to 12.
    """
    fallback = F.lit(default).cast(target_type)
    dtypes = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: _cast_nested(
                _top_level_column(name), dtypes[name], target_type, fallback
            )
            for name in _resolve_columns(df, columns)
        }
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def _iter_leaves(
    column: Column, dtype: DataType, path: list[str]
) -> Iterator[tuple[list[str], Column]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaves(
                column[field.name], field.dataType, [*path, field.name]
            )
    else:
        yield path, column


def _cast_nested(
    column: Column, dtype: DataType, target_type: DataType, fallback: Column
) -> Column:
    if isinstance(dtype, StructType):
        fields = (
            _cast_nested(column[f.name], f.dataType, target_type, fallback).alias(
                f.name
            )
            for f in dtype
        )
        return F.when(column.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(
            column,
            lambda element: _cast_nested(
                element, dtype.elementType, target_type, fallback
            ),
        )
    if isinstance(dtype, MapType):
        return F.transform_values(
            column,
            lambda _, value: _cast_nested(
                value, dtype.valueType, target_type, fallback
            ),
        )
    if isinstance(dtype, StringType) and isinstance(target_type, IntegralType):
        column = whole_number(column, target_type.simpleString())
    elif dtype != target_type:
        column = column.try_cast(target_type)
    # Unlike coalesce, this keeps the field nullable, which Arrow requires for the fields of a null struct.
    return F.when(column.isNull(), fallback).otherwise(column)


def _resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        return df.columns
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"No such columns: {missing_columns}")
    return list(columns)


def _top_level_column(name: str) -> Column:
    return F.col(quoted(name))
