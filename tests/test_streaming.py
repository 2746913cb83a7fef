"""Streams over inputs split into arrival files, stopped and restarted."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from wardline.operators import events as ev
from wardline.session import new_run_dir
from wardline.sources.tables import read_table
from wardline.streaming import board, bridge


def _arrivals(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order: arrival files."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    import glob
    import shutil
    for p in paths[:upto]:
        for f in glob.glob(f"{p}/*.parquet"):
            target = f"{landing}/{p.rsplit('/', 1)[1]}.parquet"
            shutil.copyfile(f, target)


def test_bridge_restart_equals_batch(spark, sf_dir):
    push = read_table(spark, sf_dir, "push_messages")
    store = read_table(spark, sf_dir, "fhir_resources")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _arrivals(push, "received_at", 4, f"{work}/chunks")
    landing = f"{work}/landing"
    __import__("os").makedirs(landing)
    root = new_run_dir(spark, "test_bridge")
    _stage(paths, landing, 2)
    bridge.run_bridge(spark, bridge.push_stream(spark, landing, files_per_batch=1), store, root).awaitTermination()
    _stage(paths, landing, 4)
    bridge.run_bridge(spark, bridge.push_stream(spark, landing, files_per_batch=1), store, root).awaitTermination()
    got = bridge.bridge_envelopes(spark, root)
    want = ev.bridge_batch(push, store)
    key = ["event_id", "topic", "resource"]
    assert got.count() == got.select(*key).distinct().count()
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())
    day = F.date_format(F.col("occurred_at").cast("timestamp"), "yyyy-MM-dd")
    some = got.groupBy(day.alias("day")).count().orderBy(F.desc("count")).first()
    assert bridge.published_keys(spark, root, 99, [some.day]).count() == some["count"] < got.count()
    disp = spark.read.parquet(f"{root}/dispositions")
    assert disp.count() == push.count()
    dead = disp.where("disposition = 'error' AND delivery_attempt >= 5").count()
    assert spark.read.parquet(f"{root}/dlq.fhir").count() == dead


def test_board_out_of_order(spark, sf_dir):
    store = read_table(spark, sf_dir, "fhir_resources")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shuffled = store.withColumn("_o", F.xxhash64("name", "version_id"))
    paths = _arrivals(shuffled.drop("_o").withColumn("_o", F.xxhash64("name", "version_id")).drop("_o"),
                      F.xxhash64("name", "version_id"), 3, f"{work}/chunks")
    landing = f"{work}/landing"
    __import__("os").makedirs(landing)
    root = new_run_dir(spark, "test_board")
    _stage(paths, landing, 1)
    board.run_board(board.store_stream(spark, landing, files_per_batch=1), root).awaitTermination()
    _stage(paths, landing, 3)
    board.run_board(board.store_stream(spark, landing, files_per_batch=1), root).awaitTermination()
    got = {r.resource_id: r for r in board.board_view(spark, root).collect()}
    cur = (board.encounter_versions(store).groupBy("name")
           .agg(F.max_by(F.struct("resource_id", "status", "class", "since"), "version_id").alias("c"))
           .select("c.*").where(F.col("status").isin("arrived", "in-progress")).collect())
    assert set(got) == {r.resource_id for r in cur}
    for r in cur:
        assert (got[r.resource_id].status, got[r.resource_id].since) == (r.status, r.since)
    census = {}
    for r in cur:
        census[(r["class"], r.status)] = census.get((r["class"], r.status), 0) + 1
    assert all(g.census == census[(g["class"], g.status)] for g in got.values())


def test_board_counts_versions_however_late(spark):
    # Made-up encounters: version 2 of "a" comes after news from 90 days later,
    # and so does an old version of "b", which has long finished.
    def row(name, version, day, status):
        return (name, version, "Encounter", name, f'{{"status":"{status}"}}',
                dt.datetime(2026, 1, 1) + dt.timedelta(day))
    landing, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "test_late_board")
    for batch in ([row("a", 1, 0, "finished"), row("b", 2, 1, "finished")], [row("c", 1, 200, "arrived")],
                  [row("a", 2, 110, "arrived"), row("b", 1, 0, "arrived")]):
        spark.createDataFrame(batch, "name string, version_id long, resource_type string, resource_id string, "
                                     "resource string, last_updated timestamp").coalesce(1).write.mode(
            "append").parquet(landing)
        board.run_board(board.store_stream(spark, landing), root).awaitTermination()
    assert {r.resource_id for r in board.board_view(spark, root).collect()} == {"a", "c"}


def test_lab_turnaround_stream_equals_batch(spark, sf_dir):
    from wardline.streaming import labs
    store = read_table(spark, sf_dir, "fhir_resources")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _arrivals(store, F.xxhash64("name", "version_id"), 3, f"{work}/chunks")
    landing = f"{work}/landing"
    __import__("os").makedirs(landing)
    root = new_run_dir(spark, "test_labs")
    _stage(paths, landing, 2)
    labs.run_lab_turnaround(board.store_stream(spark, landing, files_per_batch=1), root).awaitTermination()
    _stage(paths, landing, 3)
    labs.run_lab_turnaround(board.store_stream(spark, landing, files_per_batch=1), root).awaitTermination()
    got = sorted(labs.lab_turnaround_view(spark, root).collect())
    want = sorted(ev.lab_turnaround(store).collect())
    assert got == want and len(got) > 0


def test_pending_results_equal_one_batch_however_late_versions_come(spark, sf_dir):
    from wardline.streaming import labs
    store = read_table(spark, sf_dir, "fhir_resources")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _arrivals(store, F.xxhash64("version_id", "name"), 3, f"{work}/chunks")
    landing = f"{work}/landing"
    __import__("os").makedirs(landing)
    root = new_run_dir(spark, "test_pending")
    for upto in (1, 3):                             # the second run starts from the first one's checkpoint
        _stage(paths, landing, upto)
        labs.run_labs_pending(board.store_stream(spark, landing, files_per_batch=1), root).awaitTermination()
    got = {r.resource_id: r for r in labs.labs_pending_view(spark, root).collect()}
    versions = labs.result_versions(store).groupBy("name").agg(
        F.max_by(F.struct("resource_id", "patient_ref", "code", "pending"), "version_id").alias("v"),
        F.min("since").alias("since")).where("v.pending").select("v.*", "since").collect()
    assert versions and set(got) == {r.resource_id for r in versions}
    patients = [r.patient_ref for r in versions]
    for r in versions:
        want = (r.patient_ref, r.code, r.since, patients.count(r.patient_ref) if r.patient_ref else None)
        assert tuple(got[r.resource_id])[1:] == want


def test_bridge_survives_a_first_batch_without_envelopes(spark, sf_dir):
    push = read_table(spark, sf_dir, "push_messages").limit(200).collect()
    store = read_table(spark, sf_dir, "fhir_resources")
    # A made-up delivery that cannot be decoded comes first, alone.
    broken = push[0].asDict() | {"push_id": "broken", "body": "no JSON"}
    landing, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "test_broken_start")
    schema = read_table(spark, sf_dir, "push_messages").schema
    for rows in ([tuple(broken.values())], [tuple(r) for r in push]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        bridge.run_bridge(spark, bridge.push_stream(spark, landing), store, root).awaitTermination()
        got = bridge.bridge_envelopes(spark, root).select("event_id", "topic", "resource")
        want = ev.bridge_batch(spark.createDataFrame(rows, schema), store).select("event_id", "topic", "resource")
        assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_streams_read_tables_kept_as_folders_of_files(spark, small_dir):
    from wardline.streaming import labs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("push_messages", "fhir_resources"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (bridge.fhir_event_bridge_job, board.ed_board_job, labs.labs_pending_job):
        got, want = job(spark, folder), job(spark, small_dir)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() > 0
