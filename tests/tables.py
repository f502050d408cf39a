"""Build small topic tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2025, 11, 13, tzinfo=dt.timezone.utc)


def envelope(records: list[tuple], topic: str) -> pa.Table:
    """records: (key bytes|None, value bytes|None[, partition[, offset]])."""
    keys, values, parts, offsets, stamps = [], [], [], [], []
    for i, r in enumerate(records):
        keys.append(r[0])
        values.append(r[1])
        parts.append(r[2] if len(r) > 2 else 0)
        offsets.append(r[3] if len(r) > 3 else i)
        stamps.append(T0 + dt.timedelta(seconds=i))
    return pa.table({
        "key": pa.array(keys, pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": pa.array([topic] * len(records), pa.string()),
        "partition": pa.array(parts, pa.int32()), "offset": pa.array(offsets, pa.int64()),
        "timestamp": pa.array(stamps, pa.timestamp("us", tz="UTC")),
    })


def write(root: str, name: str, table: pa.Table) -> None:
    os.makedirs(root, exist_ok=True)
    pq.write_table(table, f"{root}/{name}.parquet")


def post_records(posts: list[dict]) -> list[tuple]:
    return [(json.dumps({"Id": p.get("Id")}).encode(), json.dumps(p).encode()) for p in posts]


def lines_table(lines: list[str], source_file: str = "enrolments/test.csv") -> pa.Table:
    return pa.table({
        "source_file": pa.array([source_file] * len(lines), pa.string()),
        "line_number": pa.array(list(range(1, len(lines) + 1)), pa.int64()),
        "line": pa.array(lines, pa.string()),
    })
