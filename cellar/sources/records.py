"""Readers that turn landed text lines into typed records, keeping every rejected line with a reason.

Each ``parse_*`` function returns the input rows with the typed columns added and a ``reason`` column
that is NULL for a well-formed line. ``accepted`` and ``rejected`` split such a frame, so one scan
feeds both the typed table and its quarantine. All parsing is built-in column expressions, so it
stays inside whole-stage code generation and reaches only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.parse import strict_double, strict_timestamp_ntz
from cellar.functions.text import comma_fields, field, space_fields

REASON = "reason"


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNull()).drop(REASON)


def rejected(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull()).select(*keep, REASON)


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """``lines`` plus the array column ``_f``.

    The array comes from a generator, which later filters and projections are not merged into, so every
    line is split once however many fields are read.
    """
    return lines.select("*", F.inline(F.array(F.struct(fields.alias("_f")))))


# ---------------------------------------------------------------- payments: "user_id,shop_id,time"

def parse_payments(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Comma fields with empty fields dropped; user, shop and time are fields 1-3, kept untrimmed.

    A line with fewer than three fields, or whose time is shorter than ten characters, is rejected.
    ``day`` is the first ten characters of the time, unvalidated; ``event_time`` is the first nineteen
    read strictly as a wall-clock timestamp (NULL when they are not one).
    """
    return (
        _with_fields(lines, comma_fields(F.col(line_col)))
        .withColumn("user_id", field(F.col("_f"), 1))
        .withColumn("shop_id", field(F.col("_f"), 2))
        .withColumn("time", field(F.col("_f"), 3))
        .withColumn(
            REASON,
            _first_reason(
                (F.size("_f") < 3, "too_few_fields"),
                (F.char_length("time") < 10, "short_time"),
            ),
        )
        .withColumn("day", F.substring("time", 1, 10))
        .drop("_f")
    )


def with_event_time(payments: DataFrame) -> DataFrame:
    return payments.withColumn("event_time", strict_timestamp_ntz(F.substring("time", 1, 19)))


def payments(pay_log: DataFrame) -> DataFrame:
    """Well-formed payment records (user_id, shop_id, time, day) plus the log's other columns."""
    return accepted(parse_payments(pay_log))


def payments_min_fields(pay_log: DataFrame) -> DataFrame:
    """Payment records that have three fields, whatever the length of their time field."""
    parsed = parse_payments(pay_log)
    return parsed.where(F.col(REASON).isNull() | (F.col(REASON) == "short_time")).drop(REASON)


# ---------------------------------------------------------------- scores: "name score"

def parse_scores(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Space fields; name is field 1, score is field 2 as a strict double; later fields ignored."""
    return (
        _with_fields(lines, space_fields(F.col(value_col)))
        .withColumn("name", field(F.col("_f"), 1))
        .withColumn("score", strict_double(field(F.col("_f"), 2)))
        .withColumn(
            REASON,
            _first_reason(
                (F.size("_f") < 2, "too_few_fields"),
                (F.col("score").isNull(), "bad_score"),
            ),
        )
        .drop("_f")
    )


def scores(score_lines: DataFrame) -> DataFrame:
    return accepted(parse_scores(score_lines))


# ---------------------------------------------------------------- edges: "child parent"

def parse_edges(lines: DataFrame, value_col: str = "value", header_token: str = "child") -> DataFrame:
    """Space fields; child is field 1, parent field 2. A first field equal to ``header_token`` marks
    a header (reason ``header``), fewer than two fields a malformed line."""
    fields = space_fields(F.col(value_col))
    return (
        lines.withColumn("_f", fields)
        .withColumn("child", field(F.col("_f"), 1))
        .withColumn("parent", field(F.col("_f"), 2))
        .withColumn(
            REASON,
            _first_reason(
                (F.coalesce(F.col("child") == F.lit(header_token), F.lit(False)), "header"),
                (F.size("_f") < 2, "too_few_fields"),
            ),
        )
        .drop("_f")
    )


def edges(edge_lines: DataFrame) -> DataFrame:
    """Kept (child, parent) edge lines, duplicates and self-loops included."""
    return accepted(parse_edges(edge_lines))


# ---------------------------------------------------------------- mixed site lines

# Header markers of the two record kinds mixed in one site input.
SITE_HEADER_MARKERS = ("factoryname", "addressID")
ADDRESS_PATTERN = r"^([0-9]+) +(.+)\z"
FACTORY_PATTERN = r"^(.+?) +([0-9]+)\z"


def parse_site_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Route each line: an address is digits, spaces, then a name; otherwise a factory is a name,
    spaces, then digits to the end. Headers carry reason ``header``; other lines ``malformed``.
    The address test runs first, so '12 Oak Mill 5' is an address."""
    v = F.col(value_col)
    is_header = F.lit(False)
    for marker in SITE_HEADER_MARKERS:
        is_header = is_header | v.contains(marker)
    is_address = v.rlike("(?s)" + ADDRESS_PATTERN)
    is_factory = v.rlike("(?s)" + FACTORY_PATTERN)
    kind = F.when(is_header, F.lit(None)).when(is_address, F.lit("address")).when(is_factory, F.lit("factory"))
    return (
        lines.withColumn("kind", kind)
        .withColumn(
            "id",
            F.when(F.col("kind") == "address", F.regexp_extract(v, "(?s)" + ADDRESS_PATTERN, 1)).when(
                F.col("kind") == "factory", F.regexp_extract(v, "(?s)" + FACTORY_PATTERN, 2)
            ),
        )
        .withColumn(
            "name",
            F.when(F.col("kind") == "address", F.regexp_extract(v, "(?s)" + ADDRESS_PATTERN, 2)).when(
                F.col("kind") == "factory", F.regexp_extract(v, "(?s)" + FACTORY_PATTERN, 1)
            ),
        )
        .withColumn(REASON, F.when(is_header, F.lit("header")).when(F.col("kind").isNull(), F.lit("malformed")))
    )


def site_records(site_lines: DataFrame) -> DataFrame:
    return accepted(parse_site_lines(site_lines))


def factories(site_lines: DataFrame) -> DataFrame:
    """(line_id, factory_name, address_id) of every factory line."""
    return (
        site_records(site_lines)
        .where(F.col("kind") == "factory")
        .select("line_id", F.col("name").alias("factory_name"), F.col("id").alias("address_id"))
    )


def addresses(site_lines: DataFrame) -> DataFrame:
    """(line_id, address_id, address_name) of every address line."""
    return (
        site_records(site_lines)
        .where(F.col("kind") == "address")
        .select("line_id", F.col("id").alias("address_id"), F.col("name").alias("address_name"))
    )
