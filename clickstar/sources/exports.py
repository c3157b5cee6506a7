"""Export files: verbatim CSV text checked line by line, then landed file by file.

Lines are parsed with Spark's own CSV parser (``from_csv``, see
``functions.csv_fields``); the checks are built-in column expressions.  A line is
rejected with the first failing reason, in this order:

* ``field_count`` -- not exactly nine fields (a blank line too)
* ``bad_number``  -- an id that is not an optional sign and digits within 64
  bits, or a price that is not a decimal number (surrounding spaces allowed,
  empty allowed)
* ``bad_time``    -- a present time not ``YYYY-MM-DD HH:MM:SS`` with a space or
  ``T``, an optional fraction of one to six digits and an optional `` UTC``
* ``too_long``    -- an event type over 50 or a brand over 20 characters

The ingest loads a file only when none of its lines is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.csv_fields import BAD_RECORD, QUOTED_EMPTY, clean_line, parse_fields
from clickstar.functions.typed_text import bind_text
from clickstar.schemas import DEFAULT_BRAND, LANDING_COLUMNS, LANDING_DECIMAL_SCHEMA, LANDING_SCHEMA, NULL_TOKENS, RAW_COLUMNS
from clickstar.session import stored

N_FIELDS = len(RAW_COLUMNS)
_POS = {name: i for i, name in enumerate(RAW_COLUMNS)}

REJECT_REASONS = ("field_count", "bad_number", "bad_time", "too_long")


def _raw(name: str) -> Column:
    return F.col(f"__raw_{name}")


def _value(name: str) -> Column:
    """Field text after unquoting, with NULL tokens and empty text as NULL."""
    return F.col(f"__val_{name}")


def _field_value(raw: Column) -> Column:
    return F.when(raw.isin(list(NULL_TOKENS)) | (raw == QUOTED_EMPTY) | (raw == ""), F.lit(None)).otherwise(raw)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the raw and cleaned text of each of the nine fields of ``line``.

    Each field is computed once as its own column, and so is the number or time in
    it; the checks and the landing columns refer to these instead of repeating the work.
    """
    text = clean_line(F.col("line"))
    # inline() of a one-element array turns the parsed struct into columns.  The
    # parser stands in it once, not once for each field, so it runs once per line, and
    # later filters on the fields cannot be rewritten into repeated calls of it.
    fields = parse_fields(text, [f"__raw_{n}" for n in _POS])
    raws = lines.select("*", (text == "").alias("__blank"), F.inline(F.array(fields)))
    values = [_field_value(_raw(n)).alias(f"__val_{n}") for n in _POS]
    split = raws.select("*", F.col(BAD_RECORD).isNotNull().alias("__ragged"), *values).drop(BAD_RECORD)
    return split.withColumns({f"__bound_{f.name}": bind_text(_value(f.name), f.dataType, f.name)[0] for f in LANDING_SCHEMA.fields})


def reject_reason() -> Column:
    """The first reason a split line is rejected, or NULL when it is accepted."""
    bad_count = F.col("__blank") | F.col("__ragged")
    valid = {
        f.name: bind_text(_value(f.name), f.dataType, f.name)[1] if isinstance(f.dataType, T.StringType)
        else _value(f.name).isNull() | F.col(f"__bound_{f.name}").isNotNull()
        for f in LANDING_SCHEMA.fields
    }
    bad_number = ~(valid["product_id"] & valid["category_id"] & valid["user_id"] & valid["price"])
    bad_time = ~valid["event_time"]
    too_long = ~(valid["event_type"] & valid["brand"])
    return (
        F.when(bad_count, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_time, F.lit("bad_time"))
        .when(too_long, F.lit("too_long"))
    )


def validate(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (NULL when accepted); headers are excluded by the caller."""
    return split_lines(lines).withColumn("reason", reject_reason())


def typed_columns(schema: T.StructType = LANDING_SCHEMA, fill_brand: bool = False) -> list[Column]:
    """The eight landing columns of an accepted split line, bound by position.

    ``fill_brand`` reproduces the cleaning step the ingest goes through: an
    unquoted empty brand becomes ``'other'``, while a quoted empty brand and the
    NULL tokens become NULL.
    """
    out = []
    for f in schema.fields:
        v = _value(f.name)
        c = F.col(f"__bound_{f.name}") if f in LANDING_SCHEMA.fields else bind_text(v, f.dataType, f.name)[0]
        if f.name == "brand" and fill_brand:
            c = F.when(_raw("brand").isNull(), F.lit(DEFAULT_BRAND)).otherwise(v)
        out.append(c.alias(f.name))
    return out


def typed_lines(lines: DataFrame, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """file_id, line_no and the landing columns of every accepted data line."""
    checked = validate(lines).where(F.col("reason").isNull())
    return checked.select("file_id", "line_no", *typed_columns(schema))


def typed_lines_decimal(lines: DataFrame) -> DataFrame:
    """As ``typed_lines`` with the declared id types: decimal(20,0) and decimal(38,0)."""
    return typed_lines(lines, LANDING_DECIMAL_SCHEMA)


def file_verdicts(checked: DataFrame) -> DataFrame:
    """Per file: data_lines, rejected_lines, first_reason and loaded.

    ``checked`` holds file_id, line_no, reason for data lines and a ``__header``
    flag; header-only files appear with zero data lines.  The aggregation is
    partial per task before the shuffle, so a large file is no hot spot. Reasons
    are compared as numbers, because text would have the lines sorted by file.
    """
    data = ~F.col("__header")
    rejected = data & F.col("reason").isNotNull()
    reasons = F.array(*(F.lit(reason) for reason in REJECT_REASONS))
    number = F.array_position(reasons, F.col("reason")).cast("int")
    return checked.groupBy("file_id").agg(
        F.sum(data.cast("long")).alias("data_lines"),
        F.sum(rejected.cast("long")).alias("rejected_lines"),
        F.min_by(F.when(rejected, number), F.when(rejected, F.col("line_no"))).alias("first_reason"),
    ).withColumn("first_reason", F.get(reasons, F.col("first_reason") - 1)).withColumn("loaded", (F.col("rejected_lines") == 0) & (F.col("data_lines") > 0))


def check_files(lines: DataFrame, header: Column) -> DataFrame:
    """Split and validate every line; ``header`` marks each file's header line."""
    flagged = lines.withColumn("__header", header)
    checked = split_lines(flagged).withColumn("reason", F.when(~F.col("__header"), reject_reason()))
    return checked


def bound_lines(checked: DataFrame, text_fields: Sequence[str] = ()) -> DataFrame:
    """Checked lines with their landing columns, kept as files: parsing is dear, and several results need each line.

    ``text_fields`` names raw fields that landing lacks and that the lines carry as text besides. The text of a whole
    line stays with the rejected ones. Lines that are bound already are returned as they are.
    """
    if "__raw_brand" not in checked.columns:
        return checked
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    fields = [*typed_columns(LANDING_SCHEMA, fill_brand=True), *(_value(name).alias(name) for name in text_fields)]
    return stored(checked.select("file_id", "line_no", "__header", "reason", rejected_text, *fields), "export-lines")


def ingest_files(checked: DataFrame, text_fields: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(landed rows with file_id, verdict per file): a file with any rejected line loads nothing.

    ``checked`` may be bound already. The rows carry its ``text_fields`` besides.
    """
    lines = bound_lines(checked, text_fields)
    verdicts = file_verdicts(lines)
    good = verdicts.where("loaded").select("file_id")
    rows = lines.where(~F.col("__header")).join(good, "file_id", "left_semi").select("file_id", *LANDING_COLUMNS, *text_fields)
    return rows, verdicts


def skipped_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landing rows, rejected lines) of the files that the ingest skips for a rejected line.

    The rows are those of all their good lines. A rejected line has file_id, line_no, reason and its text.
    """
    bound = bound_lines(checked)
    skipped = file_verdicts(bound).where("rejected_lines > 0").select("file_id")
    lines = bound.where(~F.col("__header")).join(skipped, "file_id", "left_semi")
    return lines.where("reason is null").select(*LANDING_COLUMNS), lines.where("reason is not null").select("file_id", "line_no", "reason", "line")


def header_by_line_no(line_no: str = "line_no") -> Column:
    return F.col(line_no) == 1
