"""The shared intake of the upload log: the frames every submission job builds on.

``Intake`` holds lazily built DataFrames over one data folder:

* ``uploads``    - the log with repeated rows removed (one row per upload_id);
* ``files``      - per upload with records: stored rows and first record number;
* ``meta``       - per upload with records: contest, header, types, first record number;
* ``records``    - one row per distinct record with its parse and validation;
* ``headers``    - per upload with records: its first record and the header check;
* ``checks``     - per upload: data records, bad records and the row-hash sum;
* ``tags``       - per upload: contest, submission, team name and memo tags;
* ``validation`` - per upload: accepted or the first reason it is not;
* ``receipts``   - per accepted upload: tags, row count and checksum.

The record pipeline reads ``upload_records`` twice: once for per-upload sizes
and first record numbers (hash aggregates; only map-side partial aggregates are
shuffled), and once for the records themselves, which are shuffled exactly
once, on (upload_id, salt). Deduplication and the join with per-upload data
both use that one partitioning: the per-upload side is shuffled to it and is
the hash-join build side, so the records are neither broadcast nor shuffled
again. Uploads with many records are spread over several salts (see
``handin.operators.skew``). Every aggregation has fixed-width buffers, so Spark
plans hash aggregates, never a sort of the record table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.functions import csv_dialect as csv
from handin.functions import values as val
from handin.operators import dedupe, records as rec, skew
from handin.sources.tables import Tables

TAG_COLUMNS = ["contest_id", "submission_id", "team_name", "memo"]


def file_stats(records: DataFrame) -> DataFrame:
    """Per upload: stored rows (copies included) and the first record number."""
    return records.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.min("record_no").alias("first_no"),
    )


def missing(c) -> F.Column:
    """Null or empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == "")


class LogFrames:
    """The five log tables as given DataFrames (for example a slice of the log)."""

    def __init__(self, *, uploads, upload_records, contests, teams, sample_ids=None):
        self.uploads = uploads
        self.upload_records = upload_records
        self.contests = contests
        self.teams = teams
        self.sample_ids = sample_ids


def contest_frames(spark: SparkSession, data_dir: str, contest_id: str) -> LogFrames:
    """The log of one contest: the other contests' records are dropped before anything is shuffled by upload."""
    t = Tables(spark, data_dir)
    uploads = t.uploads.filter(F.col("contest_id") == contest_id)
    ids = uploads.select("upload_id").distinct()
    return LogFrames(
        uploads=uploads,
        upload_records=t.upload_records.join(ids, "upload_id", "left_semi"),
        contests=t.contests,
        teams=t.teams,
    )


class Intake:
    """Lazily built frames over the log tables.

    ``source`` is a data folder (read with ``Tables``) or any object with the
    tables as DataFrame attributes, such as ``LogFrames``.
    """

    def __init__(self, spark: SparkSession, source, rows_per_bucket: int | None = None):
        self.spark = spark
        self.tables = Tables(spark, source) if isinstance(source, str) else source
        self.rows_per_bucket = rows_per_bucket or skew.ROWS_PER_BUCKET

    def attach(self, per_upload: DataFrame) -> DataFrame:
        """Join one-row-per-upload data onto ``records`` without a hot task.

        The per-upload side is repeated once per salt of large uploads and joined
        on (upload_id, salt), the partitioning ``records`` already has, so the
        records are not shuffled again.
        """
        per_salt = skew.salt_keys(per_upload, self.hot, "upload_id").hint("shuffle_hash")
        return self.records.join(per_salt, ["upload_id", skew.SALT])

    @cached_property
    def uploads(self) -> DataFrame:
        return dedupe.uploads_once(self.tables.uploads)

    @cached_property
    def contests(self) -> DataFrame:
        return self.tables.contests

    @cached_property
    def files(self) -> DataFrame:
        return file_stats(self.tables.upload_records)

    @cached_property
    def meta(self) -> DataFrame:
        """Per upload with records: its contest, header, column types and first record number."""
        contests = self.contests.select("contest_id", "header", "column_types")
        up = dedupe.uploads_once(self.tables.uploads, ["contest_id"]).select("upload_id", "contest_id")
        return (
            self.files.join(up, "upload_id")
            .join(contests, "contest_id", "left")
            .select("upload_id", "contest_id", "header", "column_types", "n_stored", "first_no")
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Per upload with records: its first record, that record's fields and the header check."""
        first = self.records.filter(F.col("is_first"))
        return first.select(
            "upload_id",
            "contest_id",
            "header",
            "column_types",
            F.col("record_no").alias("first_no"),
            F.col("text").alias("first_text"),
            csv.has_bom(csv.drop_trailing_cr(F.col("text"))).alias("bom"),
            rec.header_fields(F.col("text")).alias("first_fields"),
            F.col("is_header").alias("header_match"),
        )

    @cached_property
    def hot(self) -> DataFrame:
        return skew.hot_keys(self.files, "upload_id", "n_stored", self.rows_per_bucket)

    @cached_property
    def distinct_records(self) -> DataFrame:
        """Distinct records, hash partitioned on (upload_id, salt)."""
        salted = skew.salt_rows(self.tables.upload_records, self.hot, "upload_id", "record_no")
        return (
            salted.repartition("upload_id", skew.SALT)
            .groupBy("upload_id", skew.SALT, "record_no", "text")
            .agg(F.count(F.lit(1)).alias("n_copies"))
        )

    @cached_property
    def _split_records(self) -> DataFrame:
        """One row per distinct record, split into fields, with what its shape tells about it.

        Whatever the value checks do not read can be dropped before them, so that their rows stay narrow.
        """
        meta = skew.salt_keys(
            self.meta.select(
                "upload_id", "contest_id", "header", "column_types", "first_no", val.type_letters(F.col("column_types")).alias("kinds"),
                F.size("header").alias("width"),
            ),
            self.hot,
            "upload_id",
        ).hint("shuffle_hash")
        joined = self.distinct_records.join(meta, ["upload_id", skew.SALT])
        is_first = F.col("record_no") == F.col("first_no")
        # For records other than the first both sides are null, so that neither is lower-cased.
        of_first = lambda name: F.when(is_first, F.col(name))
        is_header = rec.header_matches(rec.header_fields(of_first("text")), of_first("header"))
        base = joined.select(
            "upload_id",
            skew.SALT,
            "record_no",
            "text",
            "n_copies",
            "contest_id",
            "header",
            "column_types",
            "kinds",
            "width",
            is_first.alias("is_first"),
            rec.clean_text(F.col("text"), is_first).alias("clean"),
            is_header.alias("is_header"),
        )
        split = base.withColumn("fields", csv.split_fields(F.col("clean"))).withColumn(
            "is_data", ~F.col("is_header") & (F.col("clean") != "")
        )
        misfit = F.when(F.col("is_data"), rec.misfit(F.col("fields"), F.col("width")))
        return split.withColumn("misfit", misfit).drop("width")

    def _checked(self, parse, parse_values=None) -> DataFrame:
        """The split records with ``reason``, ``column`` and what ``parse`` gives of ``row_hash`` and ``values``."""
        split = self._split_records.withColumn("data_fields", F.when(F.col("is_data") & F.col("misfit").isNull(), F.col("fields")))
        parsed = split.withColumn("parsed", parse("data_fields", "kinds"))
        if parse_values:
            parsed = parsed.withColumn("typed", parse_values("data_fields", "kinds"))
        reason, place = rec.problem(F.col("misfit"), F.col("parsed"))
        checked = parsed.withColumns({"reason": reason, "column": F.get("header", place)})
        good = F.col("is_data") & F.col("reason").isNull()
        given = {"values": "typed" if parse_values else "parsed", "row_hash": "parsed"}
        has = lambda name: name in checked.schema[given[name]].dataType.names
        return checked.withColumns({c: F.when(good, F.col(f"{given[c]}.{c}")) for c in given if has(c)}).drop(
            "parsed", "typed", "kinds", "misfit", "data_fields"
        )

    @cached_property
    def records(self) -> DataFrame:
        """One row per distinct record, with its upload's contest data, parse and checks.

        Hashes and values come from two functions, and Spark leaves out the values where a
        job reads none. Jobs that know what they read take ``checked_records``.
        """
        return self._checked(val.hashed_typed_values, val.typed_values)

    def checked_records(self, *, values: bool = False, row_hash: bool = False) -> DataFrame:
        """``records`` with only those of ``values`` and ``row_hash`` that are asked for, each field parsed once."""
        if values and row_hash:
            return self._checked(val.typed_values_with_hash)
        return self._checked(val.typed_values if values else val.hashed_typed_values if row_hash else val.invalid_values)

    @cached_property
    def checks(self) -> DataFrame:
        """Per upload with records: the header check, data records, bad records and the row-hash sum."""
        return self.records.groupBy("upload_id").agg(
            F.bool_or("is_header").alias("header_match"),
            F.count_if(F.col("is_data")).alias("n_data"),
            F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("n_bad"),
            val.hash_sum(F.col("row_hash")).alias("hash_sum"),
        )

    @cached_property
    def tags(self) -> DataFrame:
        """Per distinct upload: its tags, team and times, and whether the tags are usable."""
        teams = self.tables.teams.select("team_id", "team_name", F.col("created_at"))
        t = self.uploads.join(teams, "team_id", "left")
        reason = F.when(missing("submission_id"), F.lit("missing submission_id")).when(
            missing("team_name"), F.lit("missing team_name")
        )
        return t.select(
            "upload_id",
            "contest_id",
            "team_id",
            "submission_id",
            "team_name",
            "memo",
            "file_name",
            "submitted_at",
            "logged_at",
            "created_at",
            reason.isNull().alias("ok"),
            reason.alias("reason"),
        )

    @cached_property
    def validation(self) -> DataFrame:
        """Per distinct upload: accepted, or the first reason it cannot be published."""
        t = self.tags.join(self.checks, "upload_id", "left")
        reason = (
            F.when(~F.col("ok"), F.lit("missing_tags"))
            .when(F.col("header_match").isNull(), F.lit("no_records"))
            .when(~F.col("header_match"), F.lit("header"))
            .when(F.col("n_bad") > 0, F.lit("bad_record"))
        )
        return t.select(
            "upload_id",
            "contest_id",
            "team_id",
            "submission_id",
            "team_name",
            "memo",
            "submitted_at",
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
            F.coalesce("n_data", F.lit(0)).alias("n_data"),
            F.when(F.col("header_match"), F.coalesce("n_bad", F.lit(0))).otherwise(F.lit(0)).alias("n_bad"),
            val.checksum_text(F.col("hash_sum")).alias("checksum"),
        )

    @cached_property
    def receipts(self) -> DataFrame:
        """Per accepted upload: tags, team, time, data rows and checksum."""
        return self.validation.filter("accepted").select(
            "upload_id",
            *TAG_COLUMNS,
            "team_id",
            "submitted_at",
            F.col("n_data").alias("n_rows"),
            "checksum",
        )
