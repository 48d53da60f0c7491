"""Joining records to their upload when one upload holds a large share of rows.

One bulk upload may hold a third of all records. A plain join on upload_id sends
all of its records to one task. Here the records of every upload larger than
``rows_per_bucket`` get a salt, ``record_no mod n_salts``, and that upload's one
row on the other side is repeated once per salt, so the upload's records spread
over ``n_salts`` tasks.

The list of large uploads is broadcast. Its size is bounded by construction:
an upload is on it only when it has more than ``rows_per_bucket`` rows, so the
list has at most ``total_rows / rows_per_bucket`` entries (about a million at
10^12 records with the default of 2^20 rows per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
SALT = "_salt"


def hot_keys(sizes: DataFrame, key: str, size_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows, and how many salts each gets."""
    return sizes.filter(F.col(size_col) > rows_per_bucket).select(
        key, F.ceil(F.col(size_col) / F.lit(rows_per_bucket)).cast("int").alias("_n_salts")
    )


def salt_rows(big: DataFrame, hot: DataFrame, key: str, spread) -> DataFrame:
    """Add the salt column to the rows of the large side.

    ``spread`` is a column name or an integral Column that varies within a key,
    such as a record number or a hash of a record id.
    """
    spread = F.col(spread) if isinstance(spread, str) else spread
    hot = hot.withColumnRenamed(hot.columns[0], key) if hot.columns[0] != key else hot
    return (
        big.join(F.broadcast(hot), key, "left")
        .withColumn(SALT, F.coalesce(F.pmod(spread, F.col("_n_salts")), F.lit(0)).cast("int"))
        .drop("_n_salts")
    )


def salt_keys(small: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Repeat each row of the one-row-per-key side once per salt of its key."""
    hot = hot.withColumnRenamed(hot.columns[0], key) if hot.columns[0] != key else hot
    return (
        small.join(F.broadcast(hot), key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n_salts"), F.lit(1)) - 1)))
        .drop("_n_salts")
    )
