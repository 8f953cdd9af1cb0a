"""Building and parsing batch file names and archive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.functions.times import compact_utc, event_time

_BATCH_NAME_PATTERN = (
    r"^batch_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)_(\d{4,9})\.jsonl\z"
)
_LINE_COUNT_GROUP = 7


def batch_name(flushed_at: Column | str, n_lines: Column | str) -> Column:
    """Build the file name ``batch_<UTC flush time>_<line count>.jsonl``."""
    return F.format_string("batch_%s_%04d.jsonl", compact_utc(flushed_at), n_lines)


def add_sequence_suffix(file_name: Column, seq_num: Column) -> Column:
    """Suffix duplicate file names: ``-2.jsonl`` for the second, ``-3.jsonl`` for the third, etc."""
    suffix = F.when(seq_num > 1, F.format_string("-%d.jsonl", seq_num)).otherwise(
        ".jsonl"
    )
    return F.replace(file_name, F.lit(".jsonl"), suffix)


def strip_sequence_suffix(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"-\d+\.jsonl\z", ".jsonl")


def parse_flush_time(file_name: Column) -> Column:
    """Parse the flush time from a batch file name; null for a non-standard name or invalid time."""
    iso_timestamp = F.regexp_replace(
        file_name, _BATCH_NAME_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    return F.when(file_name.rlike(_BATCH_NAME_PATTERN), event_time(iso_timestamp))


def parse_line_count(file_name: Column) -> Column:
    """Parse the line count from a batch file name; null whenever ``parse_flush_time`` is null."""
    count = F.regexp_extract(
        file_name, _BATCH_NAME_PATTERN, _LINE_COUNT_GROUP
    ).try_cast("int")
    return F.when(parse_flush_time(file_name).isNotNull(), count)


def archive_key(run_date: Column | str, batch_file: Column | str) -> Column:
    """Build the user-facing key of an archived file: ``yyyy/MM/dd/<file stem>.parquet``."""
    stem = F.replace(batch_file, F.lit(".jsonl"))
    return F.concat(F.date_format(run_date, "yyyy/MM/dd/"), stem, F.lit(".parquet"))
