"""Drop lines that many documents share: navigation, licence headers, footers.

Every line is reduced to a key (white space stripped at both ends, A-Z
lower-cased) and counted once per document. Lines whose key reaches the document
threshold lose every occurrence; the rest are joined again in their order.

Only hashes and positions are shuffled to count lines and to find the dropped
ones. The texts move once, to meet their dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import KEY, SPACES, ascii_lower, frequent_keys, keyed, read_documents, source_columns


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that distinct lines of any corpus keep distinct hashes.

    The hash of one column seeds the next, so the number comes first: the key is then
    hashed under another seed.
    """
    return [F.xxhash64(key).alias("line_a"), F.xxhash64(F.lit(1), key).alias("line_b")]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_key_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents with their common lines removed from the text.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these names
    in the input are replaced. A null or empty text is one empty line and comes
    back as an empty text. Every row counts as a document, repeated rows too.
    An empty table gives an empty result.
    """
    rows = keyed(docs, id_col, text_col)
    lines = F.split("text", "\n")

    counts = (
        rows.select(F.explode_outer(F.array_distinct(F.transform(lines, line_key))).alias("key"))
        .filter(F.char_length("key") >= min_key_chars)
        .select(*_hashes(F.col("key")))
        .groupBy("line_a", "line_b")
        .count()
    )
    common = frequent_keys(counts, min_documents, "common-lines")
    dropped = (
        rows.select(*KEY, F.posexplode_outer(lines).alias("position", "line"))
        .select(*KEY, "position", line_key(F.col("line")).alias("key"))
        .filter(F.char_length("key") >= min_key_chars)
        .select(*KEY, "position", *_hashes(F.col("key")))
        .join(common, ["line_a", "line_b"], "left_semi")
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    # Source columns come back in a step of their own, as they may be named like those in use here.
    return (
        rows.join(dropped, KEY, "left")
        .select("doc", "text", "dropped", lines.alias("lines"))
        .select(
            "doc",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("kept"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
        .select(*source_columns(docs, text_col, "n_lines", "n_dropped"), F.col("kept").alias(text_col), "n_lines", "n_dropped")
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what is left."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


#: The report in DuckDB's SQL.
COMMON_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keys AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key FROM keys WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keys LEFT JOIN common USING (key)
GROUP BY doc_id
"""
