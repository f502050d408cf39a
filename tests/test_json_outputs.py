"""JSON outputs checked against plain-Python versions of their rules."""

import json
import math

import pyarrow.parquet as pq
import pytest

from keyflow import schemas
from keyflow.plans import enrolment, posts


def _default(field, value):
    t = field.dataType.typeName()
    if t == "struct":
        if value is None or not isinstance(value, dict):
            return None
        return {f.name: _default(f, value.get(f.name)) for f in field.dataType.fields}
    if t == "array":
        items = value if isinstance(value, list) else []
        elem = field.dataType.elementType
        return [{f.name: _default(f, (e or {}).get(f.name)) for f in elem.fields} if e is not None else None
                for e in items]
    if t == "integer":
        return 0 if value is None else value
    if t == "boolean":
        return False if value is None else value
    return value


def expected_post(raw: dict) -> dict:
    return {f.name: _default(f, raw.get(f.name)) for f in schemas.POST.fields}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_printed_posts_apply_model_defaults(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table = pq.read_table(f"{root}/post_log.parquet").to_pylist()
    want = {(r["topic"], r["partition"], r["offset"]): expected_post(json.loads(r["value"])) for r in table}
    got = posts.print_rows(spark, root).collect()
    assert len(got) == len(table)
    for r in got:
        assert json.loads(r["value"]) == want[(r["topic"], r["partition"], r["offset"])]


def _number(s):
    import re
    return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s) is not None


def expected_enrolment(line: str):
    fields = line.split(";")
    kept = list(fields)
    while kept and kept[-1] == "":
        kept.pop()
    if len(kept) < 21:
        return None
    y = fields[0]
    import re
    if not re.fullmatch(r"[+-]?[0-9]+", y) or not -2**31 <= int(y) < 2**31:
        return None
    out = {}
    for i, (name, dtype) in enumerate(schemas.ENROLMENT_FIELDS):
        s = fields[i]
        if name == "year":
            out[name] = int(s)
        elif name == "studentCount":
            if s == "":
                continue
            if not _number(s):
                return None
            v = math.trunc(float(s))
            if not -2**31 <= v < 2**31:
                return None
            out[name] = v
        elif name in ("dutStudentsCount", "ingStudentsCount"):
            if s == "":
                continue
            if not _number(s):
                return None
            out[name] = float(s)
        elif s != "":
            out[name] = s
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrolment_json_leaves_out_empty_fields(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table = pq.read_table(f"{root}/enrolment_csv.parquet").to_pylist()
    want = {}
    for r in table:
        if r["line_number"] != 1:
            e = expected_enrolment(r["line"])
            if e is not None:
                want[(r["source_file"], r["line_number"])] = e
    got = enrolment.json_encode_non_empty(spark, root).collect()
    assert len(got) == sum(1 for r in table if r["line_number"] != 1 and (r["source_file"], r["line_number"]) in want)
    for r in got:
        assert json.loads(r["value"]) == want[(r["source_file"], r["line_number"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_round_trip_law(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = enrolment.envelope_roundtrip(spark, root).collect()
    table = pq.read_table(f"{root}/enrolment_log.parquet").to_pylist()
    assert len(rows) == len(table)
    for r in rows:
        if r["year"] is not None:
            assert len(r["key_bytes"]) == 4
    src = {(t["topic"], t["partition"], t["offset"]): t for t in table}
    for r in rows:
        t = src[(r["topic"], r["partition"], r["offset"])]
        if len(t["key"]) == 4:
            assert bytes(r["key_bytes"]) == t["key"]
            assert r["year"] == int.from_bytes(t["key"], "big", signed=True)
        if t["value"] is not None:
            assert bytes(r["value_bytes"]) == t["value"]


@pytest.mark.parametrize("job", [enrolment.enrolment_ingest, enrolment.atomic_sink, enrolment.keyed_sink],
                         ids=["ingest", "atomic", "keyed"])
def test_published_enrolments_equal_the_good_lines(spark, data_root, job):
    root = f"{data_root}/sf0.01"
    table = pq.read_table(f"{root}/enrolment_csv.parquet").to_pylist()
    want = {}
    for r in table:
        if r["line_number"] != 1:
            e = expected_enrolment(r["line"])
            if e is not None:
                want[(r["source_file"], r["line_number"])] = e
    got = job(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        e = want[(r["source_file"], r["line_number"])]
        assert json.loads(r["value"]) == e
        assert bytes(r["key"]) == e["year"].to_bytes(4, "big", signed=True)
