"""Key-separator-value text lines, as fed to a console producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator per console file pattern: schedule lines are key:title, post backups key&JSON.
SEPARATORS = {"console/schedule-*.txt": ":", "console/posts-backup-*.txt": "&"}


def glob_to_like(pattern: str) -> str:
    return pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%")


def matches(pattern: str) -> Column:
    """source_file ends with the glob ``pattern`` (a path suffix)."""
    like = glob_to_like(pattern)
    return F.col("source_file").like(like) | F.col("source_file").like("%/" + like)


def keyed_text_scan(lines: DataFrame, separators: dict[str, str] | None = None) -> DataFrame:
    """Split each line of the matching files at its first separator, no trimming.

    ``separators`` maps a file glob to its separator. Returns source_file,
    line_number, key (null when the line has no separator) and value.
    """
    separators = separators or SEPARATORS
    sep = None
    for pattern, s in separators.items():
        sep = (F.when(matches(pattern), F.lit(s)) if sep is None else sep.when(matches(pattern), F.lit(s)))
    rows = lines.withColumn("_sep", sep).where(F.col("_sep").isNotNull())
    pos = F.expr("locate(_sep, line)")
    found = pos > 0
    key = F.when(found, F.expr("substring(line, 1, locate(_sep, line) - 1)"))
    value = F.when(found, F.expr("substring(line, locate(_sep, line) + length(_sep))")).otherwise(F.col("line"))
    return rows.select("source_file", "line_number", key.alias("key"), value.alias("value"))
