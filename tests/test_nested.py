"""Tests for flattening and casting nested schemas other than the flight record schema."""

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType

from skytally.operators.nested import cast_leaves, flatten_structs
from tests.support import collect_rows

SCHEMA = "id int, `a.b` struct<c: struct<`d e`: string>, list: array<struct<x: int>>>, tags map<string, array<string>>"
ROWS = [
    (1, ((" 5 ",), [(7,), None, (None,)]), {"k": ["1", "x", None]}),
    (None, None, None),
]


@pytest.fixture
def nested(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_flatten_names_columns_by_path_and_preserves_arrays(nested):
    flat_df = flatten_structs(nested, ["a.b"], prefix="p", separator="/")
    assert flat_df.columns == ["id", "p/a.b/c/d e", "p/a.b/list", "tags"]
    assert [tuple(row)[1:3] for row in flat_df.collect()] == [
        (" 5 ", [(7,), None, (None,)]),
        (None, None),
    ]


def test_flatten_is_idempotent(nested):
    flat_df = flatten_structs(nested, separator=".")
    assert collect_rows(flatten_structs(flat_df, separator=".")) == collect_rows(
        flat_df
    )


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(spark.createDataFrame([], "a struct<b: int>, a_b int"))


def test_unknown_columns_are_named_in_the_error(nested):
    with pytest.raises(ValueError, match="nope"):
        cast_leaves(nested, LongType(), 0, ["nope"])


def test_cast_preserves_structure_and_is_idempotent(nested):
    cast_df = cast_leaves(nested, LongType(), -1)
    assert cast_df.collect() == [
        (1, ((5,), [(7,), None, (-1,)]), {"k": [1, -1, -1]}),
        (-1, None, None),
    ]
    assert cast_leaves(cast_df, LongType(), -1).collect() == cast_df.collect()


@pytest.mark.parametrize(
    ("target", "default", "expected"),
    [
        (LongType(), 0, (0, 12, 1, 0)),
        (DoubleType(), 0.5, (12.7, 12.7, 1.0, 0.5)),
        (StringType(), "?", ("12.7", "12.7", "true", "?")),
    ],
)
def test_cast_scalar_columns(spark, target, default, expected):
    df = spark.createDataFrame(
        [("12.7", 12.7, True, None)], "a string, b double, c boolean, d int"
    )
    assert tuple(cast_leaves(df, target, default).first()) == expected
