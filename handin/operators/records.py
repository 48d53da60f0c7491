"""Per-record rules: header detection, parsing and validation against a contest.

All rules are column expressions over one record row that already carries its
upload's contest header, column types and first record number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from handin.functions import csv_dialect as csv


def header_fields(first_text: Column) -> Column:
    """Fields of a file's first record: trailing CR and one byte-order mark dropped."""
    return csv.split_plain(csv.drop_bom(csv.drop_trailing_cr(first_text)))


def lower_all(arr: Column) -> Column:
    return F.transform(arr, F.lower)


def header_matches(fields: Column, header: Column) -> Column:
    """The first record equals the contest header, case ignored, order kept."""
    return F.coalesce(lower_all(fields) == lower_all(header), F.lit(False))


def clean_text(text: Column, is_first: Column) -> Column:
    """Record text as parsed: one trailing CR dropped, and one byte-order mark
    dropped from the file's first record."""
    line = csv.drop_trailing_cr(text)
    return F.when(is_first, csv.drop_bom(line)).otherwise(line)


def misfit(fields: Column, width: Column) -> Column:
    """Why a data record's fields cannot be its contest's columns, null if they can.

    ``field_count`` (their number differs from ``width``, or a quote is left open)
    or else ``empty_id`` (first field empty or only spaces).
    """
    return F.when(fields.isNull() | (F.size(fields) != width), F.lit("field_count")).when(
        F.trim(F.get(fields, F.lit(0))) == "", F.lit("empty_id")
    )


def problem(misfit: Column, typed: Column) -> tuple[Column, Column]:
    """(reason, place) for a data record, both null when it is valid.

    Reasons, first that applies: those of ``misfit``, ``bad_int``, ``bad_double``. The
    place is that of the first column that fails for that reason, from 0; null for
    ``field_count``. ``typed`` is what a function of ``handin.functions.values``, such
    as ``typed_values``, found in the record's fields, kept as a column.
    """
    bad_int, bad_double = typed["bad_int"], typed["bad_double"]
    reason = (
        F.when(misfit.isNotNull(), misfit)
        .when(bad_int.isNotNull(), F.lit("bad_int"))
        .when(bad_double.isNotNull(), F.lit("bad_double"))
    )
    place = F.when(misfit == "empty_id", F.lit(0)).when(misfit.isNull(), F.coalesce(bad_int, bad_double))
    return reason, place
