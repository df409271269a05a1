"""CSV objects of any name, by batch and by stream. All uploads here are made up for the tests."""

from __future__ import annotations

import os

import pytest

from strata.plans import runs as P
from strata.session import work_dir
from strata.sinks.tables import Warehouse, read_layer
from strata.streaming import ingest

HEADER = "timestamp,sending_address,receiving_address,amount\n"
#: Object name, content, modified time in seconds.
UPLOADS = [
    ("a.csv", HEADER + "1,s1,r1,1\n", 100),
    ("_x.csv", HEADER + '2,"s,2",r2,none\n\n', 100),
    (".hidden/deep/y.CSV", "Amount, Sending Address \n3,s3,extra\n4\n", 200),
    ("_day/b c%20+é.csv", "﻿receiving_address,amount,amount\nr5,5,6\n", 200),
    ("deep/er/empty.csv", HEADER, 300),
    ("nothing.csv", "", 300),
    ("notes.txt", HEADER + "9,s9,r9,9\n", 300),
]
ROWS = [
    ("1", "s1", "r1", "1", 100),
    ("2", "s,2", "r2", None, 100),
    (None, "s3", None, "3", 200),
    (None, None, None, "4", 200),
    (None, None, "r5", "5", 200),
]


def upload(folder, name, content, seconds):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(content)
    os.utime(path, (seconds, seconds))


def raw_rows(spark, warehouse):
    raw = read_layer(spark, warehouse, "raw")
    picked = raw.selectExpr("timestamp", "sending_address", "receiving_address", "amount", "unix_seconds(batch_ts)")
    return sorted(map(tuple, picked.collect()), key=str)


@pytest.fixture
def landing(tmp_path):
    for args in UPLOADS:
        upload(tmp_path, *args)
    return str(tmp_path)


def test_ingest_takes_every_object_once(spark, landing):
    wh = Warehouse(work_dir(spark, "objects"))
    P.ensure_layers(spark, wh)
    assert len(P.ingest_csv(spark, landing, wh, max_batches=1)) == 1
    assert len(P.ingest_csv(spark, f"file:{landing}", wh)) == 2
    assert P.ingest_csv(spark, landing, wh) == []
    assert raw_rows(spark, wh) == sorted(ROWS, key=str)


def test_stream_takes_every_object_once(spark, landing):
    wh = Warehouse(work_dir(spark, "object_stream"))
    P.ensure_layers(spark, wh)

    def catch_up():
        query = ingest.start_ingest(spark, landing, wh, wh.path("_checkpoints", "ingest"))
        query.awaitTermination()
        assert query.exception() is None
        return raw_rows(spark, wh)

    assert catch_up() == sorted(ROWS, key=str)
    assert catch_up() == sorted(ROWS, key=str)
    # One more object of the newest batch, then a newer one.
    upload(landing, "_late.csv", HEADER + "6,s6,r6,6\n", 300)
    late = [*ROWS, ("6", "s6", "r6", "6", 300)]
    assert catch_up() == sorted(late, key=str)
    upload(landing, "new.csv", HEADER + "7,s7,r7,7\n", 400)
    assert catch_up() == sorted([*late, ("7", "s7", "r7", "7", 400)], key=str)
