"""Read and write CSV files with a header, using options that make the round trip lossless.

Files follow RFC 4180: quotes are doubled and a backslash is an ordinary character. Null is written as an empty
field and an empty string as ``""``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV folder at ``path``, removing all files from previous runs."""
    writer = df.write.options(**_CSV_OPTIONS, partitionOverwriteMode="static")
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv`."""
    # The reader converts every value equal to nullValue to null, quoted or not. Use a random sentinel that
    # appears in no file, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path).select(*schema.names)
