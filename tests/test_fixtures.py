"""Golden results on small hand-built inputs, and the edge cases of each rule.

All posts, names, talks and enrolment rows here are made up for the tests.
"""

import json

import pytest

from keyflow.plans import enrolment, posts
from tests.tables import envelope, lines_table, post_records, write

USER = {"Id": 77, "FriEndsCount": 5, "Location": "null", "URL": "null", "Description": "made up 🌱"}


def _post(i, created, name, text, tags):
    return {"Id": i, "CreatedAt": created, "Text": text, "User": dict(USER, Name=name),
            "HashtagEntities": [{"Text": t} for t in tags]}


SAMPLE = [
    _post(901, 1763021100000, "Ines", "Coffee first, then talks #bdxio", ["coffee", "bdxio"]),
    _post(902, 1763023999000, "Marek", "Clear slides, thank you #BDXIO", ["slides"]),
    _post(903, 1763024400000, "Ines", "The second room is full #bdxio", ["rooms", "bdxio"]),
    _post(904, 1763029000000, "Odile", "Lunch!", ["food"]),
    _post(905, 1763033000000, "Yuto", "Learned a lot at bdxio today", []),
    _post(906, 1763032000000, "Odile", "Who restores state stores? #bdxio", ["Streams", "streams", "bdxio"]),
]
SCHEDULE = [
    ("1763020800000", "Opening: why logs matter"),
    ("1763024400000", "Tables from changes"),
    ("1763031600000", "Panel: streams at night"),
]


@pytest.fixture()
def sample(scratch):
    write(scratch, "post_log", envelope(post_records(SAMPLE), "posts_json"))
    write(scratch, "schedule_log", envelope([(k.encode(), v.encode()) for k, v in SCHEDULE], "talk_schedule"))
    return scratch


def test_mentions_need_the_keyword_in_the_text(spark, sample):
    assert posts.mentions_per_user(spark, sample, "kafka").count() == 0
    got = {r["user_name"]: r["n_posts"] for r in posts.mentions_per_user(spark, sample, "bdxio").collect()}
    assert got == {"Ines": 2, "Marek": 1, "Odile": 1, "Yuto": 1}
    assert posts.mentions_per_user(spark, sample, "BDXIO").count() == 4


def test_explode_and_hashtag_sets(spark, sample):
    assert posts.explode_hashtags(spark, sample).count() == 9
    got = {r["user_name"]: r["hashtags"] for r in posts.hashtags_per_user(spark, sample).collect()}
    assert got == {"Ines": ["bdxio", "coffee", "rooms"], "Marek": ["slides"],
                   "Odile": ["Streams", "bdxio", "food", "streams"]}


def test_hashtag_listing_limits_before_sorting(spark, sample):
    all_rows = posts.list_user_hashtags(spark, sample).orderBy("position").collect()
    assert [r["user_name"] for r in all_rows] == ["Odile", "Ines", "Marek"]
    assert [r["position"] for r in all_rows] == [1, 2, 3]
    two = posts.list_user_hashtags(spark, sample, 2).orderBy("position").collect()
    assert [r["user_name"] for r in two] == ["Ines", "Marek"]
    assert posts.list_user_hashtags(spark, sample, 0).count() == 0
    assert posts.list_user_hashtags(spark, sample, -1).count() == 0


def test_talk_labels(spark, sample):
    got = {r["key"]: r["label"] for r in posts.posts_per_talk(spark, sample).collect()}
    assert got == {
        "1763020800000": "Opening: why logs matter, nombre de tweets = 2",
        "1763024400000": "Tables from changes, nombre de tweets = 1",
        "1763031600000": "Panel: streams at night, nombre de tweets = 2",
    }
    talks = {r["starts_at"].isoformat(): r["label"] for r in posts.list_talks(spark, sample).collect()}
    assert talks["2025-11-13T09:00:00"] == "Tables from changes, nombre de tweets = 1"
    assert posts.list_talks(spark, sample, 2).count() == 2


def test_misspelt_field_is_not_read(spark, sample):
    row = posts.decode_strict(spark, sample).orderBy("offset").first()
    assert row["post"]["User"]["FriendsCount"] == 0
    assert row["post"]["User"]["Location"] == "null"


def test_json_encode_round_trips(spark, sample):
    decoded = {r["offset"]: r["post"].asDict(recursive=True) for r in posts.decode_strict(spark, sample).collect()}
    for r in posts.json_encode(spark, sample).collect():
        obj = json.loads(r["json"])
        assert obj["User"]["FriendsCount"] == 0 and obj["Truncated"] is False
        assert obj == decoded[r["offset"]]


def test_keyword_case_and_null_rules(spark, scratch):
    made_up = [
        {"Id": 1, "CreatedAt": 0, "Text": "KAFKA", "User": {"Id": 1, "Name": "a"}},
        {"Id": 2, "CreatedAt": 0, "Text": "#kafkastreams", "User": {"Id": 2, "Name": "a"}},
        {"Id": 3, "CreatedAt": 0, "Text": "no keyword", "User": {"Id": 1, "Name": "b"},
         "HashtagEntities": [{"Text": "kafka"}]},
        {"Id": 4, "CreatedAt": 0, "Text": None, "User": {"Id": 1, "Name": "c"}},
        {"Id": 5, "CreatedAt": 0, "Text": "kafka", "User": {"Id": 1, "Name": None}},
        {"Id": 6, "CreatedAt": 0, "Text": "kafka", "User": None},
        {"Id": 7, "CreatedAt": 0, "Text": "ｋａｆｋａ full width", "User": {"Id": 1, "Name": "d"}},
    ]
    recs = post_records(made_up)
    write(scratch, "post_log", envelope(recs + [recs[0]], "posts_json"))
    got = {r["user_name"]: r["n_posts"] for r in posts.mentions_per_user(spark, scratch, "kafka").collect()}
    assert got == {"a": 3}
    assert {r["user_name"] for r in posts.count_by_key(spark, scratch).collect()} == {"a", "b", "c", "d"}


def test_hashtag_sets_are_case_sensitive(spark, scratch):
    made_up = [
        {"Id": 1, "User": {"Name": "x"}, "HashtagEntities": [{"Text": "Spark"}, {"Text": "spark"}]},
        {"Id": 2, "User": {"Name": "x"}, "HashtagEntities": [{"Text": "spark"}, {"Text": None}]},
        {"Id": 3, "User": {"Name": "y"}, "HashtagEntities": []},
        {"Id": 4, "User": {"Name": "z"}},
    ]
    write(scratch, "post_log", envelope(post_records(made_up), "posts_json"))
    got = {r["user_name"]: (r["hashtags"], r["n_hashtags"]) for r in posts.hashtags_per_user(spark, scratch).collect()}
    assert got == {"x": (["Spark", "spark"], 2)}


def test_hour_key_floors_at_the_hour(spark, scratch):
    made_up = [{"Id": 1, "CreatedAt": 1510304399999}, {"Id": 2, "CreatedAt": 1510304400000},
               {"Id": 3, "CreatedAt": -1}, {"Id": 4}]
    write(scratch, "post_log", envelope(post_records(made_up), "posts_json"))
    got = {r["created_at_ms"]: r["hour_key"] for r in posts.hour_key(spark, scratch).collect()}
    assert got == {1510304399999: "1510300800000", 1510304400000: "1510304400000", -1: "-3600000"}


def test_schedule_deletes_renames_and_odd_keys(spark, scratch):
    changes = [
        (b"1000", b"A"), (b"2000", b"B"), (b"1000", b"A2"), (b"2000", None), (b"3000", b""),
        (b"9999", None), (b" 4000", b"padded"), (b"4000", b"T"),
    ]
    write(scratch, "schedule_log", envelope(changes, "talk_schedule"))
    got = {r["key"]: r["value"] for r in posts.changelog(spark, scratch).collect()}
    assert got == {"1000": "A2", "3000": "", " 4000": "padded", "4000": "T"}
    dt = {r["key"]: r["starts_at"] for r in posts.key_to_datetime(spark, scratch).collect()}
    assert dt[" 4000"] is None and dt["4000"].isoformat() == "1970-01-01T00:00:04"


HEADER = ";".join(f"column {i}" for i in range(1, 22))
ROW = ["2019", "2019-20", "County", "North Shore", "N1", "Evening course in pottery", "PU", "Town school", "1", "Men",
       "58.0", "no", "", "no", "", "yes", "May be printed", "no", "Plain", "COUNTY", "C-07"]


def _row(**changes):
    fields = list(ROW)
    for i, v in changes.items():
        fields[int(i[1:])] = v
    return ";".join(fields)


def test_enrolment_line_rules(spark, scratch):
    lines = [
        "﻿" + HEADER,
        _row(),                                  # 2: good, 19 fields in JSON
        ";".join(ROW[:20]),                      # 3: 20 fields
        _row(f20=""),                            # 4: empty last field
        _row() + ";extra",                       # 5: 22 fields, accepted
        _row(f5='a "quoted" label'),             # 6: quote kept
        _row(f10="58.9"),                       # 7: 58
        _row(f10="-2.7"),                        # 8: -2
        _row(f10="1e3"),                         # 9: 1000
        _row(f10=""),                            # 10: null
        _row(f10="3000000000"),                  # 11: bad count
        _row(f10="12,5"),                        # 12: bad count
        _row(f0=" 2019"),                        # 13: bad year
        _row(f0="n/a"),                          # 14: bad year
        "",                                      # 15: blank line
        _row(f10="0"),                           # 16: zero count kept
    ]
    write(scratch, "enrolment_csv", lines_table(lines))
    reasons = {r["line_number"]: r["reason"] for r in enrolment.quarantine_bad_enrolments(spark, scratch).collect()}
    assert reasons == {3: "short_row", 4: "short_row", 11: "bad_student_count", 12: "bad_student_count",
                       13: "bad_year", 14: "bad_year", 15: "short_row"}
    valid = {r["line_number"]: r["studentCount"] for r in enrolment.valid_row_filter(spark, scratch).collect()}
    assert valid == {2: 58, 5: 58, 6: 58, 7: 58, 8: -2, 9: 1000, 10: None, 16: 0}
    records = {r["line_number"]: r for r in enrolment.enrolment_ingest(spark, scratch).collect()}
    assert set(records) == set(valid)
    first = json.loads(records[2]["value"])
    assert len(first) == 19 and first["studentCount"] == 58 and first["year"] == 2019
    assert "dutStudentsCount" not in first
    assert bytes(records[2]["key"]) == bytes.fromhex("000007e3")
    assert json.loads(records[6]["value"])["establishmenGroup"] == 'a "quoted" label'
    assert json.loads(records[16]["value"])["studentCount"] == 0
    assert "studentCount" not in json.loads(records[10]["value"])


def test_enrolment_json_is_decoded_strictly(spark, scratch):
    good = {"year": 2004, "studentCount": 3, "dutStudentsCount": 2, "schoolYear": "2004-05"}
    values = [
        json.dumps(good), "{bad", "null", json.dumps(dict(good, extra="x")),
        json.dumps(dict(good, year="2004")), json.dumps(dict(good, studentCount=7.9)),
        json.dumps(dict(good, schoolYear=2004)), json.dumps({"studentCount": 1}),
        json.dumps(dict(good, ingStudentsCount=1.5)), json.dumps(dict(good, year=3000000000)),
    ]
    write(scratch, "enrolment_log", envelope([(b"\x00\x00\x07\xe3", v.encode()) for v in values], "enrolments"))
    got = {r["offset"]: r for r in enrolment.json_decode_skip_bad(spark, scratch).collect()}
    assert set(got) == {0, 7, 8}
    assert got[7]["year"] == 0 and got[0]["dutStudentsCount"] == 2.0 and got[8]["ingStudentsCount"] == 1.5


def test_envelope_round_trip_and_keyed_sink_laws(spark, scratch):
    years = [2004, -1, 0, 2147483647, -2147483648]
    recs = [(y.to_bytes(4, "big", signed=True), b"v") for y in years] + [(b"\x01\x02", b"short")]
    write(scratch, "enrolment_log", envelope(recs, "enrolments"))
    rows = enrolment.envelope_roundtrip(spark, scratch).orderBy("offset").collect()
    assert [r["year"] for r in rows] == years + [None]
    for r, (k, v) in zip(rows[:5], recs[:5]):
        assert bytes(r["key_bytes"]) == k and bytes(r["value_bytes"]) == v
    lines = ["﻿" + HEADER] + [_row(f0=str(2000 + i % 3), f3=f"town {i}") for i in range(40)]
    write(scratch, "enrolment_csv", lines_table(lines))
    out = enrolment.keyed_sink(spark, scratch, 4).collect()
    assert len(out) == 40
    by_part = {}
    for r in out:
        assert 0 <= r["partition"] < 4
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    part_of_key = {}
    for r in out:
        assert part_of_key.setdefault(bytes(r["key"]), r["partition"]) == r["partition"]


def test_console_lines_split_at_the_first_separator(spark, scratch):
    import pyarrow as pa

    from keyflow.plans import console

    # Made-up console files: schedule lines key:title and post backups key&JSON.
    rows = [
        ("console/schedule-0.txt", 1, "1000:Talk: part 2"),
        ("console/schedule-0.txt", 2, "no separator"),
        ("console/schedule-0.txt", 3, ""),
        ("console/schedule-0.txt", 4, " 2000: padded "),
        ("console/posts-backup-000.txt", 1, '{"Id": 1}&{"Text": "Q&A"}'),
        ("console/posts-backup-000.txt", 2, '{"Id": 2}&{"Text": "cut'),
        ("console/other.txt", 1, "a:b"),
    ]
    write(scratch, "console_files", pa.table({
        "source_file": [r[0] for r in rows], "line_number": pa.array([r[1] for r in rows], pa.int64()),
        "line": [r[2] for r in rows],
    }))
    got = {(r["source_file"], r["line_number"]): (r["key"], r["value"])
           for r in console.keyed_text_scan(spark, scratch).collect()}
    assert got == {
        ("console/schedule-0.txt", 1): ("1000", "Talk: part 2"),
        ("console/schedule-0.txt", 2): (None, "no separator"),
        ("console/schedule-0.txt", 3): (None, ""),
        ("console/schedule-0.txt", 4): (" 2000", " padded "),
        ("console/posts-backup-000.txt", 1): ('{"Id": 1}', '{"Text": "Q&A"}'),
        ("console/posts-backup-000.txt", 2): ('{"Id": 2}', '{"Text": "cut'),
    }
    published = console.publish_schedule_file(spark, scratch).orderBy("seq").collect()
    assert [(r["key"], r["value"], r["seq"]) for r in published] == [("1000", "Talk: part 2", 1), (" 2000", " padded ", 2)]
    backup = console.publish_post_backup(spark, scratch).orderBy("seq").collect()
    assert [r["value"] for r in backup] == ['{"Text": "Q&A"}', '{"Text": "cut']


def test_topic_records_round_trip(spark, scratch):
    from keyflow.streaming import pipes

    write(scratch, "schedule_log", envelope([(b"key", v) for v in (b"a", b"b", b"c")], "talk_schedule"))
    assert [tuple(r) for r in posts.changelog(spark, scratch).collect()] == [("key", "c")]
    write(scratch, "post_log", envelope([(None, v) for v in (b"a", b"b", b"c", b"d", b"e")], "posts_json"))
    copied = pipes.stream_scan(spark, scratch, f"{scratch}/scan")
    assert sorted(bytes(r["value"]) for r in copied.collect()) == [b"a", b"b", b"c", b"d", b"e"]


def test_numbers_and_keys_at_their_limits(spark):
    from pyspark.sql import functions as F

    from keyflow.functions.codecs import millis_key_to_datetime
    from keyflow.functions.enrolment import parse_count, parse_number

    rows = spark.createDataFrame([("2.9999999999999999999",), ("1e999",), ("7\n",), ("-2.5",)], "s string")
    got = [tuple(r) for r in rows.select(parse_count(F.col("s")), parse_number(F.col("s"))).collect()]
    assert got == [(2, 3.0), (None, None), (None, None), (-2, -2.5)]
    key = spark.createDataFrame([("1763020800000\n",)], "key string")
    assert key.select(millis_key_to_datetime("key")).first()[0] is None
