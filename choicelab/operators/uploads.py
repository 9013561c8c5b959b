"""Validation of operator CSV uploads of leads, one landed line per row.

Each upload's first line is its header, naming the columns in any order (a
leading byte-order mark is dropped). Data lines are split on commas outside
double quotes; blank lines are skipped; data rows are numbered from 2 in line
order. A row is valid when it has as many fields as the header, a non-empty
``entity_id`` and a ``signup_date`` that is empty or shaped ``dddd-dd-dd``;
other known columns default to ''. One invalid row, or no data rows at all,
rejects the whole upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.ranking import key_rank

FIELDS = ["entity_id", "company", "role", "source", "signup_date", "request_email"]
#: What the automation reads of an upload.
LEAD_FIELDS = FIELDS[:5]
# Commas followed by an even number of double quotes up to the end of the line lie outside quotes.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
DATE_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})?$"


def _fields(line: F.Column) -> F.Column:
    raw = F.split(line, SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(raw, lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                                             F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(f))


def validate(uploads: DataFrame) -> DataFrame:
    """One row per data line: its fields by name, an error (null when valid) and the upload's verdict."""
    clean = uploads.withColumn("_text", F.regexp_replace(F.col("line"), r"\r+$", ""))
    header = (clean.filter(F.col("line_no") == 1)
              .select("upload_id", _fields(F.regexp_replace("_text", "^\ufeff", "")).alias("_header")))
    data = clean.filter((F.col("line_no") > 1) & (F.trim(F.col("_text")) != ""))
    numbered = key_rank(data.select("upload_id", "line_no", "_text"), ["upload_id"], [F.col("line_no")], "_k")
    rows = (numbered.withColumn("row_number", (F.col("_k") + 1).cast("int"))
            .join(header, "upload_id", "left")
            .withColumn("_values", _fields(F.col("_text"))))
    same_width = F.size("_values") == F.size("_header")
    # The last of equal header names counts; an absent name points past the end, which is null.
    named = {f: F.get("_values", (F.size("_header") - F.array_position(F.reverse("_header"), f)).cast("int")) for f in FIELDS}
    value = {f: v if f == "request_email" else F.coalesce(v, F.lit("")) for f, v in named.items()}
    error = (F.when(F.col("_header").isNull(), F.lit("upload has no header"))
             .when(F.size("_values") > F.size("_header"), F.lit("more fields than the header"))
             .when(F.size("_values") < F.size("_header"), F.lit("fewer fields than the header"))
             .when(value["entity_id"] == "", F.lit("entity_id is empty or missing"))
             .when(~value["signup_date"].rlike(DATE_SHAPE), F.lit("signup_date is not yyyy-mm-dd")))
    checked = rows.select("upload_id", "line_no", "row_number",
                          *[F.when(same_width, value[f]).alias(f) for f in FIELDS],
                          F.when(error.isNotNull(), F.format_string("Row %d: %s", F.col("row_number"), error))
                          .alias("error"))
    verdict = checked.groupBy("upload_id").agg(F.count_if(F.col("error").isNotNull()).alias("_bad"))
    return (checked.join(verdict, "upload_id")
            .withColumn("upload_accepted", F.col("_bad") == 0).drop("_bad"))


def lead_rows(uploads: DataFrame) -> DataFrame:
    """One row per data line of each upload as the automation takes it: its fields, ``error`` (null when valid) and ``accepted``.

    More lenient on width than ``validate``, and strict on names: the header is the upload's
    lowest line, a byte-order mark stays part of the first name, and a line may end early if all
    ``LEAD_FIELDS`` of the header are there. Fields that the header lacks are ''. Only
    empty lines are skipped. An upload with a faulty line is rejected whole; one
    without data lines has a single row, without ``line_no``, that says so.
    """
    lines = uploads.withColumn("_text", F.regexp_replace("line", r"\r$", ""))
    headers = lines.groupBy("upload_id").agg(F.min(F.struct("line_no", "_text")).alias("_h"), F.min("uploaded_at").alias("_at")).select(
        "upload_id", "_at", F.col("_h.line_no").alias("_first"), _fields(F.col("_h._text")).alias("_header"))
    data = lines.filter("_text != ''").select("upload_id", "line_no", "uploaded_at", _fields(F.col("_text")).alias("_values"))
    rows = headers.join(data.withColumnRenamed("upload_id", "_id"), (F.col("upload_id") == F.col("_id")) & (F.col("line_no") > F.col("_first")), "left")
    at = {f: (F.size("_header") - F.array_position(F.reverse("_header"), f)).cast("int") for f in LEAD_FIELDS}
    value = {f: F.when(F.array_contains("_header", f), F.get("_values", at[f])).otherwise("") for f in LEAD_FIELDS}
    short = F.exists(F.array(*value.values()), lambda v: v.isNull())
    error = (F.when(F.col("line_no").isNull(), "upload has no data lines")
             .when(F.size("_values") > F.size("_header"), "more fields than the header")
             .when(short, "line ends before a column of the lead")
             .when(value["entity_id"] == "", "entity_id is empty or missing")
             .when(~value["signup_date"].rlike(DATE_SHAPE), "signup_date is not yyyy-mm-dd"))
    checked = rows.select("upload_id", "line_no", F.coalesce("uploaded_at", "_at").alias("uploaded_at"),
                          *[v.alias(f) for f, v in value.items()], error.alias("error"))
    rejected = checked.filter("error is not null").select("upload_id", F.lit(False).alias("_ok")).distinct()
    return checked.join(rejected, "upload_id", "left").withColumn("accepted", F.coalesce("_ok", F.lit(True))).drop("_ok")


def upload_verdicts(uploads: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per upload: accepted, data rows and its error messages; uploads without data rows are rejected."""
    sizes = checked.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    errors = (checked.filter(F.col("error").isNotNull()).groupBy("upload_id")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("row_number", "error"))),
                               lambda e: e["error"]).alias("_errors")))
    none = F.array().cast("array<string>")
    return (uploads.select("upload_id").distinct().join(sizes, "upload_id", "left").join(errors, "upload_id", "left")
            .select("upload_id", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.when(F.coalesce("rows", F.lit(0)) == 0, F.array(F.lit("CSV contains no data rows")))
                    .otherwise(F.coalesce("_errors", none)).alias("errors"))
            .withColumn("accepted", F.size("errors") == 0))
