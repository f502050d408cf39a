"""Enrolment records: CSV lines to typed rows, typed rows to and from JSON.

All parsing is expressed with Spark's built-in string, cast and JSON functions, so
it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import int_to_bytes
from keyflow.schemas import ENROLMENT_FIELDS, ENROLMENT_NAMES

SEPARATOR = ";"
N_FIELDS = 21
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent; no blanks, no grouping commas.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

STRING_FIELDS = [n for n, t in ENROLMENT_FIELDS if t.typeName() == "string"]
INT_FIELDS = ["year", "studentCount"]
DOUBLE_FIELDS = ["dutStudentsCount", "ingStudentsCount"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but the header (line 1) of each file."""
    return lines.where(F.col("line_number") != 1)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line at every separator; quotes are ordinary characters.

    Adds ``fields`` (all fields), ``n_fields`` (separators + 1) and ``n_kept`` (the
    number of fields once trailing empty fields are dropped).
    """
    stripped = F.regexp_replace("line", f"{SEPARATOR}+$", "")
    return (
        lines.withColumn("fields", F.split("line", SEPARATOR, -1))
        .withColumn("n_fields", F.size("fields"))
        .withColumn(
            "n_kept",
            F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, SEPARATOR, -1))),
        )
    )


def raw_fields(fields: Column | str) -> list[Column]:
    """The first 21 fields as text, named as the enrolment fields; missing ones null."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return [F.get(fields, i).alias(name) for i, name in enumerate(ENROLMENT_NAMES)]


def parse_year(s: Column) -> Column:
    """An optional sign and digits within int range, else null."""
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_count(s: Column) -> Column:
    """A decimal number truncated toward zero within int range, else null."""
    short = F.regexp_replace(s, r"(\.[0-9]{18})[0-9]+", "$1")  # a decimal cast would round what follows
    exact = short.try_cast("decimal(38,18)")
    whole = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact))
    return F.when(s.rlike(NUMBER_PATTERN), whole.try_cast("int"))


def parse_number(s: Column) -> Column:
    """A finite number, else null; JSON has no infinity."""
    number = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def typed(lines_with_fields: DataFrame) -> DataFrame:
    """Add the 21 typed enrolment columns and ``error`` to split lines.

    ``error`` is the name of the first field, in column order, that is non-empty
    but does not convert; an empty year also fails. Null means the row converts.
    """
    f = F.col("fields")
    year_s, count_s, dut_s, ing_s = F.get(f, 0), F.get(f, 10), F.get(f, 12), F.get(f, 14)
    cols = []
    for i, (name, dtype) in enumerate(ENROLMENT_FIELDS):
        s = F.get(f, i)
        if name == "year":
            c = parse_year(s)
        elif name == "studentCount":
            c = parse_count(s)
        elif name in DOUBLE_FIELDS:
            c = parse_number(s)
        else:
            c = s
        cols.append(c.alias(name))
    error = (
        F.when(parse_year(year_s).isNull(), F.lit("year"))
        .when((count_s != "") & parse_count(count_s).isNull(), F.lit("studentCount"))
        .when((dut_s != "") & parse_number(dut_s).isNull(), F.lit("dutStudentsCount"))
        .when((ing_s != "") & parse_number(ing_s).isNull(), F.lit("ingStudentsCount"))
    )
    return lines_with_fields.select("*", *cols, error.alias("error"))


def reject_reason(lines_with_fields: DataFrame) -> Column:
    """Why a split line is not a record, or null when it is one."""
    f = F.col("fields")
    year_s, count_s, dut_s, ing_s = F.get(f, 0), F.get(f, 10), F.get(f, 12), F.get(f, 14)
    return (
        F.when(F.col("n_kept") < N_FIELDS, F.lit("short_row"))
        .when(parse_year(year_s).isNull(), F.lit("bad_year"))
        .when((count_s != "") & parse_count(count_s).isNull(), F.lit("bad_student_count"))
        .when((dut_s != "") & parse_number(dut_s).isNull(), F.lit("bad_dut_count"))
        .when((ing_s != "") & parse_number(ing_s).isNull(), F.lit("bad_ing_count"))
    )


def encode_non_empty() -> Column:
    """The typed enrolment columns as compact JSON without null or empty-string fields.

    Zero counts are kept; the year and student count are JSON integers.
    """
    parts = []
    for name, dtype in ENROLMENT_FIELDS:
        c = F.col(name)
        if dtype.typeName() == "string":
            c = F.nullif(c, F.lit(""))
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts))


def record_key() -> Column:
    """The record key: the year as 4 big-endian bytes."""
    return int_to_bytes(F.col("year"))


# JSON type names as reported by schema_of_variant.
_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_ABSENT = ["VOID"]


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$['{name}']", "variant"))


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded enrolment struct ``e`` and its skip reason ``skip_reason``.

    A value is skipped when it is not a JSON object (cut text, the literal null),
    has a field outside the 21 names (case-sensitive), or a field of the wrong JSON
    type: year and studentCount integers within int range, the other two counts
    numbers, the rest strings. Missing or null fields decode to null, except year,
    which becomes 0. The reason is null for a decoded record.

    Each value is parsed once, into a variant behind a generator, so the per-field
    checks read the parsed value instead of parsing the text again.
    """
    text = F.col(value).cast("string")
    parsed = df.select(
        "*",
        F.inline(F.array(F.struct(F.try_parse_json(text).alias("_v"), F.json_object_keys(text).alias("_keys")))),
    )
    v, keys = F.col("_v"), F.col("_keys")
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(n) for n in ENROLMENT_NAMES]))) > 0
    bad_type = F.lit(False)
    for name, dtype in ENROLMENT_FIELDS:
        t = _field_type(v, name)
        present = t.isNotNull() & ~t.isin(*_ABSENT)
        if name in INT_FIELDS:
            ok = t.isin(*_INTEGRAL) & F.try_variant_get(v, f"$['{name}']", "int").isNotNull()
        elif name in DOUBLE_FIELDS:
            ok = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        else:
            ok = t == "STRING"
        bad_type = bad_type | (present & ~ok)
    reason = (
        F.when(v.isNull() | keys.isNull(), F.lit("not_an_object"))
        .when(unknown, F.lit("unknown_field"))
        .when(bad_type, F.lit("wrong_type"))
    )
    fields = []
    for name, dtype in ENROLMENT_FIELDS:
        c = F.try_variant_get(v, f"$['{name}']", dtype.simpleString())
        if name == "year":
            c = F.coalesce(c, F.lit(0))
        fields.append(c.alias(name))
    return parsed.withColumn("e", F.struct(*fields)).withColumn("skip_reason", reason).drop("_v", "_keys")
