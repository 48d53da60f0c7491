"""Shared steps for operators over tables of documents.

A document is a row with an id and a text. Operators that compute something per
document and bring it back to the row need a key that exists even when ids are
null or repeated: ``keyed`` derives one from id and text together. Rows that
agree in both get the same key and, since results depend only on the text, the
same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.session import new_work_dir, shared_root

#: ASCII white space, the only characters that separate words.
SPACES = " \t\n\x0b\x0c\r"

#: The two columns that identify a document in intermediate tables.
KEY = ["doc_key", "doc_check"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``KEY``, the text (null as empty) and the whole source row as struct ``doc``.

    Keeping the source row in a struct lets it carry columns of any name.
    """
    return docs.select(
        F.xxhash64(id_col, text_col).alias(KEY[0]),
        F.hash(id_col, text_col).alias(KEY[1]),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct("*").alias("doc"),
    )


def source_columns(docs: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``keyed``'s source rows, without those an operator replaces."""
    return [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in replaced]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged.

    ``lower`` does this for pure ASCII text, which has one byte a character.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before anything that follows.

    Spark moves a filter on computed columns below the step that computes them and
    repeats their expressions there, even inside lambdas that run per array element.
    A generator with one output row keeps the filter above it. For the same reason
    arrays of computed elements are exploded with the ``outer`` functions here, for
    which Spark infers no filter.
    """
    return df.select(F.inline_outer(F.array(F.struct("*"))))


def staged(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts the lineage.

    A lost executor then costs a reread, not another run of what made the table.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_keys(counts: DataFrame, least: int, label: str) -> DataFrame:
    """The keys of ``counts`` whose ``count`` is at least ``least``, as a stored table to semi-join with.

    Spark splits the rows of a frequent key over several tasks only if both sides of
    the join are shuffled for it. Keys taken straight from their aggregation are not;
    a stored table is, or it is broadcast if it is small.
    """
    return staged(counts.filter(F.col("count") >= least).drop("count"), label)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small table kept in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()
