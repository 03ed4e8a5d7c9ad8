"""Helpers for reading corpus tables, building row keys, and checkpointing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.folders import join_path, create_session_folder
from skytally.sources.tables import write_table

ROW_KEY = ["row_id", "row_version"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to documents even if ids are duplicated or null.

    Rows with the same id and text share a key, and also have identical results. The key is two independent hashes,
    96 bits in total, to avoid collisions even among billions of different texts with the same id.
    """
    hash_inputs = ["doc_id", "text", F.isnull("doc_id"), F.isnull("text")]
    return [
        F.xxhash64(*hash_inputs).alias("row_id"),
        F.hash(*hash_inputs).alias("row_version"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def replace_text(df: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Unpack the ``row`` struct, updating ``text`` and ``n_chars`` (if present) where ``changed`` is true."""
    df = df.select("row", changed.alias("changed"), F.when(changed, text).alias("text"))
    updated_row = F.col("row").withField("text", F.col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    return df.select(
        F.inline(F.array(F.when(F.col("changed"), updated_row).otherwise(F.col("row"))))
    )


def checkpoint_and_clean_shuffles(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or a new shared folder, read it back, and delete the upstream shuffle files.

    Spark would otherwise keep those files until garbage collection, and they can be as large as the corpus.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_table(df, path or create_session_folder(spark))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
