import json
import os
import tempfile

from tests.helpers import utc
from topicpulse.schemas import MESSAGE, POST, POST_COLUMNS
from topicpulse.sources.documents import export_documents, import_dump
from topicpulse.sources.messages import decode_messages

# Made-up message values for the test, including deliberately broken ones.
VALUES = [
    b'{"text": "gol", "id_tweet": 1173003000000000030, "followers_count_author": 12, "category": "Sport"}',
    b'{"text": "gol", "id_tweet": 2, "followers_count_author": "12", "category": "Sport"}',
    b'{"text": 5, "id_tweet": 3}',
    b'{"text": null, "id_tweet": 4}',
    b'{"limit": {"track": 5}}',
    b'{"text": "trunc',
    b'[1, 2]',
    b'"just a string"',
    b'{"text": "caf\xe8"}',
    b'  {"text": "spazi", "entities": {"hashtags": [{"text": "A"}, {"text": 3}, {"indices": [1]}]}}',
    b'{"text": "x", "entities": "none", "ingest_ts": "2019-09-16T00:32:05.167951Z"}',
    b'{"text": "a", "zz": NaN}',
    b'{"text": "a", "text": "b", "zz": {"k": 1, "k": 2}}',
    b'{"text": "a"}]', b'{"text": "a"}],{}', b'{"text": "a"},{"text": "b"}', b'null', b'',
]


def not_json(constant: str):
    raise ValueError(constant)


def expected(value: bytes):
    """Independent decoding with Python's json module."""
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    try:
        obj = json.loads(s, parse_constant=not_json)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if not isinstance(obj.get("text"), str):
        return "no_text", None
    ints = {k: (obj.get(k) if isinstance(obj.get(k), int) and not isinstance(obj.get(k), bool) else None)
            for k in ("id_tweet", "followers_count_author")}
    ent = obj.get("entities")
    tags = None
    if isinstance(ent, dict):
        raw = ent.get("hashtags")
        tags = ([t.get("text") if isinstance(t, dict) and isinstance(t.get("text"), str) else None for t in raw]
                if isinstance(raw, list) else None, )
    return None, (obj["text"], ints["id_tweet"], ints["followers_count_author"], tags)


def test_decode_matches_python_json(spark):
    rows = [("Sport", None, bytearray(v), utc(2019, 9, 16, 10, 0, i)) for i, v in enumerate(VALUES)]
    got = decode_messages(spark.createDataFrame(rows, MESSAGE)).orderBy("timestamp").collect()
    for value, r in zip(VALUES, got):
        reason, fields = expected(value)
        assert r["reason"] == reason, value
        if fields:
            tags = None
            if r["entities"] is not None:
                tags = ([h["text"] for h in r["entities"]["hashtags"]] if r["entities"]["hashtags"] is not None
                        else None, )
            assert (r["text"], r["id_tweet"], r["followers_count_author"], tags) == fields, value
    assert got[8]["value_text"] == '{"text": "caf�"}'
    assert got[10]["ingest_ts"].replace(tzinfo=None) == utc(2019, 9, 16, 0, 32, 5, 167951).replace(tzinfo=None)


def test_dump_round_trip_and_rejects(spark, data_root):
    archive = spark.read.schema(POST).parquet(os.path.join(data_root, "odd", "post_archive.parquet"))
    root = tempfile.mkdtemp(prefix="dump-")
    export_documents(archive, f"{root}/dump")
    with open(f"{root}/dump/part-broken.json", "w") as fh:
        fh.write('{"id_tweet": 1, "category": \n')  # made-up corrupt line for the test
    back = import_dump(spark, f"{root}/dump", POST, rejects_path=f"{root}/rejects")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, archive.select(*POST_COLUMNS).collect()))
    assert spark.read.parquet(f"{root}/rejects").count() == 1
    line = spark.read.text(f"{root}/dump").where("value LIKE '%id_tweet%'").first()["value"]
    doc = json.loads(line)
    assert isinstance(doc["id_tweet"], int) and doc["ingest_ts"].endswith("Z") and len(doc["ingest_ts"]) == 27
