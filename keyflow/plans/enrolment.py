"""Batch jobs over enrolment CSV files and the enrolment topic.

The ingest path parses CSV lines into typed records, sets bad lines aside with a
reason, publishes the good ones as year-keyed JSON to a topic table, reads them
back and counts them. The consume path applies read-committed visibility and
decodes each record, skipping the ones that do not decode.

Jobs that must leave a table behind (rejects, topics, skipped records) write it
below ``out`` — by default a fresh folder under the session's shared checkpoint
folder — and return a DataFrame read from what they wrote.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions import enrolment as enr
from keyflow.functions.codecs import bytes_to_int, int_to_bytes
from keyflow.operators.ordering import position_within
from keyflow.schemas import ENROLMENT_NAMES
from keyflow.session import run_dir, use_utc
from keyflow.sinks import commit_log
from keyflow.sinks.files import exists
from keyflow.sinks.topic_table import append_records
from keyflow.sources import committed
from keyflow.sources.topics import read_table

log = logging.getLogger(__name__)

CSV = "enrolment_csv"
TOPIC = "enrolment_log"
MARKERS = "txn_markers"
COMMITS = "consumer_commits"
ENVELOPE = ["topic", "partition", "offset"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return enr.with_fields(enr.data_lines(read_table(spark, root, CSV)))


def classify(lines: DataFrame) -> DataFrame:
    """Split data lines, typed where possible, with their reject reason (null if good)."""
    return enr.typed(lines.withColumn("reason", enr.reject_reason(lines)))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data line as 21 text fields, plus its field count; no quoting."""
    lines = _lines(spark, root)
    return lines.select("source_file", "line_number", "n_fields", *enr.raw_fields("fields"))


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Lines with at least 21 fields, named and typed, with the first failing field."""
    lines = _lines(spark, root).where(F.col("n_kept") >= enr.N_FIELDS)
    return enr.typed(lines).select("source_file", "line_number", *ENROLMENT_NAMES, "error")


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every data line, typed where possible, with its reject reason (null if good)."""
    return classify(_lines(spark, root))


def good_records(spark: SparkSession, root: str) -> DataFrame:
    """The good lines as records: source_file, line_number, key, value and the typed
    fields."""
    good = classified(spark, root).where(F.col("reason").isNull())
    return good.select(
        "source_file", "line_number", enr.record_key().alias("key"),
        enr.encode_non_empty().alias("value"), *ENROLMENT_NAMES,
    )


def _write_rejects(spark: SparkSession, root: str, out: str) -> DataFrame:
    bad = classified(spark, root).where(F.col("reason").isNotNull())
    bad.select("source_file", "line_number", "line", "reason").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_bad_enrolments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the lines that are not records, with the reason, to a rejects table."""
    return _write_rejects(spark, root, out or f"{run_dir(spark, 'enrolment_rejects')}/rejects")


def valid_row_filter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines that parse into a record; the others go to a rejects table."""
    out = out or run_dir(spark, "enrolment_valid")
    _write_rejects(spark, root, f"{out}/rejects")
    good = classified(spark, root).where(F.col("reason").isNull())
    return good.select("source_file", "line_number", "year", "studentCount")


def json_encode_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Each good line as JSON without null or empty-string fields."""
    return good_records(spark, root).select("source_file", "line_number", "value")


def keyed_sink(spark: SparkSession, root: str, n_partitions: int = 12, out: str | None = None) -> DataFrame:
    """Publish the good records to a topic table keyed by year, one year per partition."""
    out = out or run_dir(spark, "enrolment_topic")
    records = good_records(spark, root).select(
        "source_file", "line_number", "key", F.col("value").cast("binary").alias("value")
    )
    written = append_records(
        records, f"{out}/topic", "enrolments", n_partitions, [F.col("source_file"), F.col("line_number")]
    )
    return written.select(
        "source_file", "line_number", "key", F.col("value").cast("string").alias("value"),
        "partition", "offset",
    )


def enrolment_ingest(spark: SparkSession, root: str, n_partitions: int = 12, out: str | None = None) -> DataFrame:
    """CSV → validated typed records → year-keyed JSON topic → read back and count.

    The lines are parsed once into a table split by status: its ``bad`` part is
    the rejects table (file, line, reason), its ``good`` part feeds the topic. The
    topic is read back and decoded, and the number of decodable records is logged
    and checked against the number of good lines.
    """
    out = out or run_dir(spark, "enrolment_ingest")
    parsed = classified(spark, root).select(
        "source_file", "line_number", "line", "reason",
        F.when(F.col("reason").isNull(), enr.record_key()).alias("key"),
        F.when(F.col("reason").isNull(), enr.encode_non_empty()).alias("value"),
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("status"),
    )
    parsed.write.mode("overwrite").partitionBy("status").parquet(f"{out}/parsed")
    table = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")
    good = table.where(F.col("status") == "good").select(
        "source_file", "line_number", "key", F.col("value").cast("binary").alias("value")
    )
    topic = append_records(
        good, f"{out}/topic", "enrolments", n_partitions, [F.col("source_file"), F.col("line_number")]
    )
    read_back = enr.with_decoded(topic).where(F.col("skip_reason").isNull()).count()
    n_good = table.where(F.col("status") == "good").count()
    log.info("enrolment ingest: %d records read back for %d good lines; rejects in %s/parsed/status=bad",
             read_back, n_good, out)
    if read_back != n_good:
        raise RuntimeError(f"read back {read_back} records for {n_good} good lines")
    return topic.select("source_file", "line_number", "key", F.col("value").cast("string").alias("value"))


def atomic_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish each source file's records as one unit through a commit log."""
    out = out or run_dir(spark, "enrolment_atomic")
    records = good_records(spark, root).select("source_file", "line_number", "key", "value")
    commit_log.publish(records, out, ["source_file"])
    return commit_log.read_published(spark, out, ["source_file"])


def envelope_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Record keys and values as typed columns (year, text) and encoded back to bytes."""
    t = read_table(spark, root, TOPIC)
    return t.select(
        *ENVELOPE,
        bytes_to_int("key").alias("year"),
        F.col("value").cast("string").alias("value_text"),
    ).select(
        "*",
        int_to_bytes("year").alias("key_bytes"),
        F.col("value_text").cast("binary").alias("value_bytes"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Records with the decoded enrolment fields and a skip reason."""
    return enr.with_decoded(records.select(*ENVELOPE, "value")).select(*ENVELOPE, "e.*", "skip_reason")


def _decode_and_log(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Decode once, write decoded and skipped records apart, log where the skipped
    ones are listed and the counts, and return the decoded rows."""
    decoded = decode_records(records).withColumn(
        "status", F.when(F.col("skip_reason").isNull(), F.lit("decoded")).otherwise(F.lit("skipped"))
    )
    decoded.write.mode("overwrite").partitionBy("status").parquet(out)
    table = spark.read.schema(decoded.schema).parquet(out)
    skipped = table.where(F.col("status") == "skipped").count()
    log.warning("skipped %d records; %s/status=skipped lists each with its position and reason", skipped, out)
    good = table.where(F.col("status") == "decoded")
    log.info("decoded %d enrolment records", good.count())
    return good.select(*ENVELOPE, *ENROLMENT_NAMES)


def json_decode_skip_bad(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every topic record decoded, no transaction filter; bad ones skipped."""
    use_utc(spark)
    out = out or f"{run_dir(spark, 'enrolment_decode')}/decoded"
    return _decode_and_log(spark, read_table(spark, root, TOPIC), out)


def committed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The enrolment records a read-committed consumer sees, envelope unchanged."""
    use_utc(spark)
    vis = committed.visible(read_table(spark, root, TOPIC), read_table(spark, root, MARKERS))
    return vis.select(*ENVELOPE, "key", "value", "timestamp")


def enrolment_consume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read-committed records, decoded; undecodable ones skipped and logged."""
    use_utc(spark)
    out = out or f"{run_dir(spark, 'enrolment_consume')}/decoded"
    vis = committed.visible(read_table(spark, root, TOPIC), read_table(spark, root, MARKERS))
    return _decode_and_log(spark, vis, out)


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Decoded read-committed records per topic partition, 0 where none."""
    parts = read_table(spark, root, TOPIC).select("topic", "partition").distinct()
    counts = enrolment_consume(spark, root).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return parts.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("n_records", F.lit(0)).alias("n_records")
    )


def progress_sample(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """Every n-th decoded record per topic partition, with its running count."""
    rows = position_within(enrolment_consume(spark, root), ["topic", "partition"],
                           [F.col("offset")], "running_count")
    return rows.where(F.col("running_count") % n == 0).select(
        *ENVELOPE, F.col("running_count").cast("long"), "year", "geographicUnit", "studentCount"
    )


def enrolment_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Decoded read-committed records and their students per year."""
    return enrolment_consume(spark, root).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.col("studentCount").cast("long")), F.lit(0)).alias("total_students"),
        F.count_if(F.col("studentCount").isNull()).alias("n_null_counts"),
    )


def resumable_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each group's records from its committed position on.

    The records are first written below ``out``; only then are the new positions added
    to ``out``/commits, so a failed read commits nothing. A later run with the same
    ``out`` goes on from there and returns the records that are new.
    """
    use_utc(spark)
    out = out or run_dir(spark, "resumable_scan")
    positions = committed.committed_positions(read_table(spark, root, COMMITS))
    if exists(spark, f"{out}/commits"):
        own = committed.committed_positions(spark.read.parquet(f"{out}/commits"))
        positions = positions.join(own, ["group_id", "topic", "partition"], "left_anti").unionByName(own)
    rows = committed.resume(read_table(spark, root, TOPIC), positions).select(
        "group_id", *ENVELOPE, "key", "value"
    )
    read = f"{out}/read-{uuid.uuid4().hex}"
    rows.write.parquet(read)
    rows = spark.read.schema(rows.schema).parquet(read)
    rows.groupBy("group_id", "topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset")
    ).withColumn("committed_at", F.current_timestamp()).withColumn(
        "metadata", F.lit(None).cast("string")
    ).write.mode("append").parquet(f"{out}/commits")
    return rows


def transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction on the enrolment topic: its extent, and whether it was committed,
    aborted or is still open. Records without a producer belong to none."""
    use_utc(spark)
    records = read_table(spark, root, TOPIC).where(F.col("transactional") & F.col("producer_id").isNotNull())
    markers = read_table(spark, root, MARKERS).select(*committed.KEYS, "offset", "marker", "timestamp")
    found = committed.with_closing_marker(records.select(*committed.KEYS, "offset", "timestamp"), markers)
    outcome = F.when(F.col("closed").isNull(), "open").when(F.col("closed.marker") == "COMMIT", "committed")
    return found.groupBy(*committed.KEYS, "closed").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"), F.min_by("timestamp", "offset").alias("started_at"),
    ).select(*committed.KEYS, "first_offset", "last_offset", "n_records",
             outcome.otherwise("aborted").alias("outcome"), "started_at", F.col("closed.timestamp").alias("ended_at"))


def enrolment_trends(spark: SparkSession, root: str) -> DataFrame:
    """Students and the share of women per place, programme group and year, with the
    change since the year before. Lines repeated in any file count once."""
    good = classified(spark, root).where(F.col("reason").isNull())
    lines = good.select(F.slice("fields", 1, enr.N_FIELDS).alias("line"), "geoLevel", "geographicUnit", "group",
                        "year", "sex", F.col("studentCount").cast("long").alias("n"))
    once = lines.dropDuplicates(["line"])
    place = ["geoLevel", "geographicUnit", "group"]
    years = once.groupBy(*place, "year").agg(
        F.sum("n").alias("n_students"), F.coalesce(F.sum(F.when(F.col("sex") == "2", F.col("n"))), F.lit(0)).alias("women"))
    before = Window.partitionBy(*place).orderBy(F.col("year").cast("long")).rangeBetween(-1, -1)
    change = F.col("n_students") - F.col("previous_students")
    return years.withColumn("previous_students", F.first("n_students").over(before)).select(
        *place, "year", "n_students", F.try_divide("women", "n_students").alias("women_share"),
        "previous_students", change.alias("change"), F.try_divide(change, "previous_students").alias("growth"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    use_utc(spark)
    positions = committed.committed_positions(read_table(spark, root, COMMITS))
    ends = (
        read_table(spark, root, TOPIC).select("topic", "partition", "offset")
        .unionByName(read_table(spark, root, MARKERS).select("topic", "partition", "offset"))
        .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    )
    return positions.join(ends, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", "position", "end_offset",
        (F.col("end_offset") - F.col("position")).alias("lag"), "last_commit_at",
    )


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record count, offset and time ranges and null values per topic partition."""
    use_utc(spark)
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    recs = (
        read_table(spark, root, "post_log").select(*cols)
        .unionByName(read_table(spark, root, "schedule_log").select(*cols))
        .unionByName(read_table(spark, root, TOPIC).select(*cols))
    )
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
    )
