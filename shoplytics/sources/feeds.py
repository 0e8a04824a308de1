"""Parsing landed delimited lines (payments, views and shops) into typed rows with a status.

A landed line is `user_id,shop_id,time_stamp` for payment and view feeds, and the ten shop
fields for the shop feed. Each line gets a validation status; accepted lines become typed
rows and the others are kept, with file and line number, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.ids import parse_integral_id
from shoplytics.functions.lines import empty_as_null, field, split_fields, strip_carriage_return
from shoplytics.functions.times import parse_event_time

EVENT_HEADER = "user_id,shop_id,time_stamp"
EVENT_FEEDS = ("pay", "view")
SHOP_FEED = "shop"

# Text layouts accepted in shop lines: plain decimal integers, and decimal or scientific numbers.
DECIMAL_INTEGER = r"^[+-]?\d+\z"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

SHOP_COLUMNS = (
    ("shop_id", "long"), ("city_name", "string"), ("location_id", "int"), ("per_pay", "double"),
    ("score", "double"), ("comment_cnt", "int"), ("shop_level", "int"),
    ("cate_1_name", "string"), ("cate_2_name", "string"), ("cate_3_name", "string"),
)


def glob_to_regex(pattern: str) -> str:
    """A file-name glob (`*`, `?`) as an anchored regular expression; `*` stays within a folder."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch.isalnum() or ch in "/_-":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + r"\z"


def _event_status(line: Column, fields: Column) -> Column:
    n = F.size(fields)
    uid = parse_integral_id(field(fields, 1))
    sid = parse_integral_id(field(fields, 2))
    ts = parse_event_time(field(fields, 3))
    return (F.when(F.trim(line) == "", "empty")
            .when(F.lower(F.trim(line)) == EVENT_HEADER, "header")
            .when(n != 3, "field_count")
            .when(uid.isNull() | sid.isNull(), "bad_id")
            .when(ts.isNull(), "bad_time")
            .otherwise("ok"))


def _optional(c: Column, pattern: str) -> Column:
    return (c == "") | c.rlike(pattern)


def _shop_status(line: Column, fields: Column) -> Column:
    n = F.size(fields)
    padded = [F.coalesce(field(fields, i), F.lit("")) for i in range(1, 11)]
    ids_ok = (padded[0].rlike(DECIMAL_INTEGER) & padded[2].rlike(DECIMAL_INTEGER)
              & (padded[1] != "")
              & padded[0].try_cast("long").isNotNull() & padded[2].try_cast("int").isNotNull())
    numbers_ok = (_optional(padded[3], NUMBER_TEXT) & _optional(padded[4], NUMBER_TEXT)
                  & _optional(padded[5], DECIMAL_INTEGER) & _optional(padded[6], DECIMAL_INTEGER)
                  & ((padded[5] == "") | padded[5].try_cast("int").isNotNull())
                  & ((padded[6] == "") | padded[6].try_cast("int").isNotNull()))
    return (F.when(F.trim(line) == "", "empty")
            .when((n < 3) | (n > 10), "field_count")
            .when(~ids_ok, "bad_id")
            .when(~numbers_ok, "bad_number")
            .otherwise("ok"))


def line_status(lines: DataFrame) -> DataFrame:
    """Every line with its status: ok, empty, header, field_count, bad_id, bad_time or bad_number."""
    text = strip_carriage_return("line_text")
    fields = split_fields(text)
    status = F.when(F.col("feed") == SHOP_FEED, _shop_status(text, fields)).otherwise(
        _event_status(text, fields))
    return lines.withColumn("status", status)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Payment or view lines with status, and typed user_id, shop_id, event_time when valid."""
    text = strip_carriage_return("line_text")
    fields = split_fields(text)
    return (lines
            .withColumn("status", _event_status(text, fields))
            .withColumn("user_id", parse_integral_id(field(fields, 1)))
            .withColumn("shop_id", parse_integral_id(field(fields, 2)))
            .withColumn("event_time", parse_event_time(field(fields, 3))))


def parse_id_pairs(lines: DataFrame) -> DataFrame:
    """Lines read for their first two fields only: `ok` when both are integral ids, else `bad`."""
    fields = split_fields(strip_carriage_return("line_text"))
    uid = parse_integral_id(field(fields, 1))
    sid = parse_integral_id(field(fields, 2))
    ok = (F.size(fields) >= 2) & uid.isNotNull() & sid.isNotNull()
    return (lines.withColumn("status", F.when(ok, "ok").otherwise("bad"))
            .withColumn("user_id", uid).withColumn("shop_id", sid))


def parse_shop_lines(lines: DataFrame) -> DataFrame:
    """Shop lines with status and the ten typed shop fields; empty fields become null."""
    text = strip_carriage_return("line_text")
    fields = split_fields(text)
    out = lines.withColumn("status", _shop_status(text, fields))
    for i, (name, typ) in enumerate(SHOP_COLUMNS, start=1):
        raw = empty_as_null(field(fields, i))
        out = out.withColumn(name, raw if typ == "string" else raw.try_cast(typ))
    return out


def feed_files(lines: DataFrame, feed: str | None = None, pattern: str | None = None) -> DataFrame:
    """Lines of one feed, optionally only files whose name matches a glob such as `pay/2016-07/*.csv`."""
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    if pattern is not None:
        lines = lines.where(F.col("file_name").rlike(glob_to_regex(pattern)))
    return lines
