"""Shared helpers for corpus operators: reading text columns and passing whole rows through.

An operator first packs each input row into a single struct, so that input column names can never
collide with its working columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.operators.ordered import top_n_per_group

ROW = "row"
IDENTITY = "identity"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    column = named(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``num_folds - 1``, for holdout splits."""
    return F.crc32(named(id_col).cast("string").cast("binary")) % num_folds


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which bounds how widely a hot key is worth spreading."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_rows(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each row into the ``ROW`` struct, alongside working columns computed from it."""
    columns = [column.alias(name) for name, column in working_cols.items()]
    return docs.select(F.struct("*").alias(ROW), *columns)


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``ROW`` struct and append ``extra_cols``, which replace fields of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    retained_cols = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *[F.col(ROW)[name].alias(name) for name in retained_cols], *extra_cols
    )


def row_identity_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even if their ids are duplicated or null."""
    hash_inputs = [
        expr for name in content_cols for expr in (named(name), named(name).isNull())
    ]
    # Make it nullable to match the materialized copy. A cast would reshuffle the texts.
    digest = F.nullif(F.xxhash64(*hash_inputs), F.lit(0))
    return F.struct(named(id_col).alias("id"), digest.alias("digest"))


def one_per(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Keep the first row per key. Rows are reduced map-side first, so skewed keys are safe."""
    return top_n_per_group(rows, [key], order or [key], 1, "_first").drop("_first")
