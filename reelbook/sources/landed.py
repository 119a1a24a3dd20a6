"""Parsing and validation of landed daily JSON-lines files.

Landed files arrive as one row per text line (``file_name, line_no, line``).
Each line is checked and parsed with built-in JSON functions only, so parsing
runs inside whole-stage code generation on the executors: the top level is
parsed once with nested objects kept as text, and each nested object is parsed
from its own (short) text. A line that fails a check keeps its first failure
reason and goes to the quarantine; valid lines become typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.json import clean_line, has_json_key, is_json_object
from reelbook.functions.times import datetime_text_seconds, is_datetime_text

FILE_DATE_PATTERN = r"_(\d{8})\.[^./]*$"
# Accepted date-time text: date, ' ' or 'T', time, optional fraction of a second.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
SECONDS_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

EVENT_COLUMNS = ("datafile_date", "processed_time", "id", "event_time", "play_bet", "play_win",
                 "altid_supid", "altid_socid", "device_id", "device_id_type_os",
                 "device_id_type_model", "device_platform")
PLAYER_COLUMNS = ("datafile_date", "processed_time", "id", "login_date", "install_date", "revenue")

# Stored layouts; ``line_no`` keeps each row's position in its landed file.
EVENTS_TABLE_SCHEMA = (
    "processed_time TIMESTAMP_NTZ, id BIGINT, event_time TIMESTAMP_NTZ, play_bet BIGINT, "
    "play_win DECIMAL(20,5), altid_supid STRING, altid_socid STRING, device_id STRING, "
    "device_id_type_os STRING, device_id_type_model STRING, device_platform STRING, "
    "line_no BIGINT, datafile_date STRING")
PLAYERS_TABLE_SCHEMA = (
    "processed_time TIMESTAMP_NTZ, id BIGINT, login_date TIMESTAMP_NTZ, "
    "install_date TIMESTAMP_NTZ, revenue DECIMAL(20,6), line_no BIGINT, datafile_date STRING")
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, reason STRING, line STRING, datafile_date STRING"


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread landed lines over the cluster when they arrive in too few splits.

    A day file that cannot be split (compressed, or one row group) is one input
    partition, which would put all its parsing into one task. When the input has
    fewer partitions than the default parallelism, the lines are redistributed
    by ``(file_name, line_no)`` first; otherwise they are parsed where they are
    read. Batch frames only; planning this reads no data.
    """
    sc = lines.sparkSession.sparkContext
    if lines.rdd.getNumPartitions() < sc.defaultParallelism:
        return lines.repartition(sc.defaultParallelism, "file_name", "line_no")
    return lines


def file_date(file_name: Column) -> Column:
    """The ``YYYYMMDD`` in a landed file's name (empty when there is none)."""
    return F.regexp_extract(file_name, FILE_DATE_PATTERN, 1)


def _computed_once(value: Column) -> Column:
    """``value`` as a generated column.

    A filter on a plain column is moved below its projection, where every mention of the
    column repeats its expression: a line would be parsed again for each check. Filters stay
    above a generated column.
    """
    return F.explode(F.array(value))


SPIN_JSON_SCHEMA = (
    "id BIGINT, EvtDatetime STRING, play STRUCT<bet: BIGINT, win: DECIMAL(20,5)>, "
    "altId STRUCT<supId: STRING, socId: STRING>, "
    "device STRUCT<id: STRING, type: STRUCT<OS: STRING, Model: STRING>, platform: STRING>")


def _text_or_empty(value: Column, text: Column, path: str, key: str) -> Column:
    """``value``, or empty text when the object at ``path`` has no ``key``; null stays null."""
    return (F.when(value.isNotNull(), value)
            .when(~has_json_key(F.get_json_object(text, path), key), F.lit("")))


def parse_spin_lines(lines: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Check and parse landed spin lines.

    Returns the event columns plus ``file_name, line_no, line, reason``; ``reason``
    is null for valid lines, else ``not_json``, ``missing_object`` or ``bad_time``.
    Each line is parsed once into the nested layout (a value of the wrong type
    becomes null on its own) plus once to confirm it is a single JSON object, also
    when the result is filtered by ``reason``.
    ``Model`` and ``platform`` are empty text when absent from their own object.
    """
    processed_time = processed_time if processed_time is not None else F.localtimestamp()
    text = clean_line(F.col("line"))
    staged = lines.select("file_name", "line_no", "line", text.alias("__text")).select(
        "*", _computed_once(F.from_json("__text", SPIN_JSON_SCHEMA)).alias("__j"))
    j = F.col("__j")
    objects_ok = (j.play.isNotNull() & j.altId.isNotNull() & j.device.isNotNull()
                  & j.device.type.isNotNull())
    evt = j.EvtDatetime
    reason = (F.when(~is_json_object(F.col("__text")), F.lit("not_json"))
              .when(~objects_ok, F.lit("missing_object"))
              .when(~is_datetime_text(evt, DATETIME_PATTERN), F.lit("bad_time")))
    staged = staged.select("*", _computed_once(reason).alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        file_date(F.col("file_name")).alias("datafile_date"),
        processed_time.cast("timestamp_ntz").alias("processed_time"),
        j.id.alias("id"),
        F.when(valid, datetime_text_seconds(evt)).alias("event_time"),
        j.play.bet.alias("play_bet"),
        j.play.win.alias("play_win"),
        j.altId.supId.alias("altid_supid"),
        j.altId.socId.alias("altid_socid"),
        j.device.id.alias("device_id"),
        j.device.type.OS.alias("device_id_type_os"),
        _text_or_empty(j.device.type.Model, F.col("__text"), "$.device.type", "Model")
        .alias("device_id_type_model"),
        _text_or_empty(j.device.platform, F.col("__text"), "$.device", "platform")
        .alias("device_platform"),
        "file_name", "line_no", "line", "reason")


def parse_login_lines(lines: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Check and parse landed login lines.

    Returns the player columns plus ``file_name, line_no, line, reason``; ``reason``
    is null for valid lines, else ``not_json`` or ``bad_date``.
    """
    processed_time = processed_time if processed_time is not None else F.localtimestamp()
    text = clean_line(F.col("line"))
    parsed = F.from_json("__text", "id BIGINT, LoginDate STRING, InstallDate STRING, "
                                   "Revenue DECIMAL(38,18)")
    staged = lines.select("file_name", "line_no", "line", text.alias("__text")).select(
        "*", _computed_once(parsed).alias("__j"))
    login, install = F.col("__j.LoginDate"), F.col("__j.InstallDate")
    login_ok = F.coalesce(login.rlike(DATE_PATTERN)
                          & F.try_to_timestamp(login, F.lit("yyyy-MM-dd")).isNotNull(),
                          F.lit(False))
    install_ok = is_datetime_text(install, SECONDS_DATETIME_PATTERN)
    reason = (F.when(~is_json_object(F.col("__text")), F.lit("not_json"))
              .when(~(login_ok & install_ok), F.lit("bad_date")))
    staged = staged.select("*", _computed_once(reason).alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        file_date(F.col("file_name")).alias("datafile_date"),
        processed_time.cast("timestamp_ntz").alias("processed_time"),
        F.col("__j.id").alias("id"),
        F.when(valid, F.to_timestamp_ntz(login, F.lit("yyyy-MM-dd"))).alias("login_date"),
        F.when(valid, datetime_text_seconds(install)).alias("install_date"),
        F.round(F.col("__j.Revenue"), 6).cast("decimal(20,6)").alias("revenue"),
        "file_name", "line_no", "line", "reason")


def valid_rows(parsed: DataFrame, columns) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
