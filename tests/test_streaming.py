"""Message-stream jobs: exactly-once output across restarts, ledger and resume."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pytest

from bidscope.plans import jobs
from bidscope.schema import LEDGER_SCHEMA, LOG_FIELDS, MESSAGE_SCHEMA
from bidscope.session import fresh_path
from bidscope.sinks.files import read_latest
from bidscope.streaming import messages as M
from bidscope.streaming import spend as S


def _records(spark, topic, partition, offsets):
    ts = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(None, f"v{o}".encode(), topic, partition, o, ts, 0) for o in offsets]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_restart_without_loss_or_repeat(spark):
    folder = fresh_path(spark, "test-messages")
    out, ledger, ckpt = fresh_path(spark, "out"), fresh_path(spark, "ledger"), fresh_path(spark, "ckpt")
    _records(spark, "ad-log", 0, range(5)).write.parquet(f"{folder}/part1")
    source = M.MessageSource(folder=folder + "/*")

    def run():
        writer = M.LedgeredWriter(spark, out, ledger, "g", None)
        M.run_to_end(M.start(M.message_stream(spark, source), ckpt, foreach_batch=writer))

    run()
    led = {(r.topic, r.partition): r.until_offset for r in read_latest(spark, ledger, LEDGER_SCHEMA).collect()}
    assert led == {("ad-log", 0): 5}
    _records(spark, "ad-log", 0, range(5, 8)).write.parquet(f"{folder}/part2")
    _records(spark, "other-topic", 0, range(3)).write.parquet(f"{folder}/part3")
    run()
    got = sorted(r.offset for r in spark.read.parquet(out).collect())
    assert got == list(range(8))
    led = {(r.topic, r.partition): r.until_offset for r in read_latest(spark, ledger, LEDGER_SCHEMA).collect()}
    assert led == {("ad-log", 0): 8}


def test_resume_from_stored_offsets(spark):
    folder = fresh_path(spark, "test-messages")
    _records(spark, "ad-log", 0, range(10)).write.parquet(f"{folder}/a")
    _records(spark, "ad-log", 1, range(4)).write.parquet(f"{folder}/b")
    ledger = spark.createDataFrame(
        [("g", "ad-log", 0, 6), ("other", "ad-log", 1, 3), ("g", "gone", 0, 99)], LEDGER_SCHEMA)
    stream = M.resume_filter(M.message_stream(spark, M.MessageSource(folder=folder + "/*")), ledger, "g")
    out, ckpt = fresh_path(spark, "out"), fresh_path(spark, "ckpt")
    M.run_to_end(M.start(M.decoded_values(stream), ckpt, sink_path=out))
    got = sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(0, o, f"v{o}") for o in range(6, 10)] + [(1, o, f"v{o}") for o in range(4)]


@pytest.mark.parametrize("files_together,batches", [(100, 1), (2.5, 3)])
def test_batches_are_limited_by_size_not_by_files(spark, files_together, batches):
    folder, out, ckpt = (fresh_path(spark, n) for n in ("test-messages", "out", "ckpt"))
    for part in range(6):
        _records(spark, "ad-log", 0, range(5 * part, 5 * part + 5)).coalesce(1).write.parquet(f"{folder}/{part}")
    size = spark.read.format("binaryFile").load(folder + "/*").agg({"length": "max"}).first()[0]
    source = M.MessageSource(folder=folder + "/*")
    if files_together < 6:
        source.bytes_per_batch = int(files_together * size)
    query = M.start(M.decoded_values(M.message_stream(spark, source)), ckpt, sink_path=out)
    M.run_to_end(query)
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == batches
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == list(range(30))


def test_stream_funnel_matches_batch(spark, sf001):
    from bidscope.operators.reports import region_funnel
    from bidscope.plans import streams
    from bidscope.sources.log_text import lines_to_log
    from pyspark.sql import functions as F
    from conftest import rows_of

    got = streams.stream_region_funnel(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/ad_messages.parquet").where(F.col("topic").isin("ad-log", "ad-log.retry"))
    want = region_funnel(lines_to_log(msgs.select(F.col("value").cast("string").alias("value"))))
    assert rows_of(got) == rows_of(want)


def test_funnel_of_many_small_files_is_written_once(spark, tmp_path, monkeypatch):
    from bidscope.plans import streams

    for part in range(5):
        _records(spark, "ad-log", 0, [part]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/ad_messages.parquet")
    written = []
    write = M.SnapshotWriter.__call__
    monkeypatch.setattr(M.SnapshotWriter, "__call__", lambda self, batch, batch_id: (written.append(batch_id), write(self, batch, batch_id)))
    streams.stream_region_funnel(spark, str(tmp_path)).collect()
    assert written == [0]


def test_funnel_state_has_no_more_partitions_than_cores(spark, sf0001, monkeypatch):
    from bidscope.plans import streams

    run, partitions = M.run_to_end, []
    monkeypatch.setattr(M, "run_to_end", lambda query: (run(query), partitions.extend(
        s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.stream_region_funnel(spark, sf0001)
    assert set(partitions) == {spark.sparkContext.defaultParallelism}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_typed_log_of_many_small_files_is_one_batch(spark, tmp_path, monkeypatch):
    from bidscope.plans import streams

    for part in range(5):
        rows = [(None, line, "ad-log", 0, 300 * part + i, datetime(2026, 3, 1, tzinfo=timezone.utc), 0) for i, line in enumerate(_spend_lines(part))]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/ad_messages.parquet")
    run, batches = M.run_to_end, []
    monkeypatch.setattr(M, "run_to_end", lambda query: (run(query), batches.extend(p.numInputRows for p in query.recentProgress)))
    typed = streams.stream_log_to_parquet(spark, str(tmp_path)).count()
    assert [n for n in batches if n] == [1500]
    assert typed == sum(line.count(b",") == 84 for part in range(5) for line in _spend_lines(part))


def test_kafka_starts_at_the_stored_offsets(spark):
    ledger = spark.createDataFrame(
        [("g", "ad-log", 0, 6), ("g", "ad-log", 2, 40), ("other", "ad-log", 1, 3), ("g", "gone", 0, 99)], LEDGER_SCHEMA)
    assert json.loads(M.starting_offsets(ledger, "g", partitions=3)) == {
        "ad-log": {"0": 6, "1": -2, "2": 40}, "ad-log.retry": {"0": -2, "1": -2, "2": -2}}
    assert json.loads(M.starting_offsets(ledger.limit(0), "g", 1, ["ad-log"])) == {"ad-log": {"0": -2}}


def _spend_lines(seed: int) -> list[bytes]:
    """Made-up log lines of a few advertisers and hours, some too short."""
    pick = random.Random(seed)
    place = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    lines = []
    for i in range(300):
        fields = [""] * 85
        for name, value in {
            "sessionid": i, "advertisersid": pick.randrange(3), "requestdate": f"2026-03-0{pick.randrange(1, 4)} 0{pick.randrange(3)}:30:00",
            "requestmode": pick.choice([1, 2, 3]), "iseffective": pick.choice([0, 1]), "isbilling": 1, "iswin": pick.choice([0, 1]),
            "winprice": pick.randrange(5000),
        }.items():
            fields[place[name]] = str(value)
        lines.append(",".join(fields[:pick.choice([85, 85, 85, 60])]).encode())
    return lines


def _spend_of(events: set[tuple[int, bytes]]) -> dict:
    place = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    want: dict = {}
    for _, line in events:
        fields = line.decode().split(",")
        if len(fields) < 85:
            continue
        get = lambda name: fields[place[name]]
        row = want.setdefault((int(get("advertisersid")), get("requestdate")[:13]), [0, 0, 0.0])
        if get("iseffective") == "1":
            row[0] += get("requestmode") == "2"
            row[1] += get("requestmode") == "3"
            row[2] += int(get("winprice")) / 1000 if get("iswin") == "1" else 0
    return {k: (a, b, round(c, 6)) for k, (a, b, c) in want.items()}


@pytest.mark.parametrize("files_per_batch,fold_every", [(1, 2), (4, 100)])
def test_spend_after_a_stop_counts_resent_messages_once(spark, files_per_batch, fold_every):
    folder, out, ckpt = (fresh_path(spark, n) for n in ("test-messages", "spend", "ckpt"))
    ts = datetime(2026, 3, 1, tzinfo=timezone.utc)
    pick, lines, events, offset = random.Random(8), _spend_lines(4), set(), 0
    table = S.ChangingTable(spark, out, S.SPEND_SCHEMA, S.SPEND_KEYS, fold_every)
    for run in range(2):
        for part in range(4):
            rows = []
            # Lines of earlier runs and files come again, at later offsets and in both partitions.
            for line in pick.choices(lines[:150 * (run + 1)], k=120):
                events.add((offset % 2, line))
                rows.append((None, line, "ad-log", offset % 2, offset, ts, 0))
                offset += 1
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/run{run}-{part}")
        source = M.MessageSource(folder=folder + "/*", files_per_batch=files_per_batch)
        spend = S.advertiser_spend(S.distinct_events(M.message_stream(spark, source)))
        M.run_to_end(M.start(spend, ckpt, output_mode="update", foreach_batch=table))
        got = {(r.advertisersid, r.hour): (r.impressions, r.clicks, round(r.spend, 6)) for r in table.read().collect()}
        assert got == _spend_of(events)


def test_consumer_command_goes_on_after_a_stop(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([("log-ingest", "ad-log", 0, 2)], LEDGER_SCHEMA).write.parquet(f"{data}/offset_ledger.parquet")
    for offsets in (range(5), range(5, 9)):
        _records(spark, "ad-log", 0, offsets).coalesce(1).write.mode("append").parquet(f"{data}/ad_messages.parquet")
        for _ in range(2):
            jobs.stream(spark, "consume", data, out, drain=True)
        assert sorted(r.offset for r in spark.read.parquet(f"{out}/records").collect()) == list(range(2, offsets[-1] + 1))
        ledger = read_latest(spark, f"{out}/ledger", LEDGER_SCHEMA).collect()
        assert [(r.group_id, r.until_offset) for r in ledger] == [("log-ingest", offsets[-1] + 1)]
