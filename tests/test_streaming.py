"""Streaming jobs, fed in pieces with a restart in between, against the batch jobs."""

import shutil

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.functions.timeparts import utc_hour_start
from larkspur.operators import maintenance as M
from larkspur.plans import reports
from larkspur.sources.tables import Crm
from larkspur.streaming import interactions as SI
from larkspur.streaming import merges as SM
from larkspur.plans.reference_sql import reference_sql
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows


def land_in_pieces(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files, split on ``order``; return the file paths in order."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, pieces + 1):
        part = folder / f"piece-{i}"
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(str(part))
        paths.append(next(p for p in part.iterdir() if p.name.endswith(".parquet")))
    return paths


def feed(paths, landing, upto):
    landing.mkdir(exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        target = landing / f"{i:03d}.parquet"
        if not target.exists():
            shutil.copy(path, target)


def interaction_pieces(spark, tmp_path):
    crm = Crm.load(spark, data_root("odd"))
    # Copies of some rows land again in the last piece, and the late rows
    # (older received_at than their id suggests) stay where their id puts them.
    copies = crm.interactions.where(F.col("id") % 7 == 0)
    pieces = land_in_pieces(crm.interactions, tmp_path / "pieces", 4, ["id"])
    extra = tmp_path / "copies"
    copies.coalesce(1).write.parquet(str(extra))
    pieces.append(next(p for p in extra.iterdir() if p.name.endswith(".parquet")))
    return crm, crm.interactions.unionByName(copies), pieces


def test_interaction_streams_survive_a_restart(spark, tmp_path):
    crm, everything, pieces = interaction_pieces(spark, tmp_path)
    landing = tmp_path / "landing"
    jobs = {
        # Logs are compacted after every second micro-batch, so reads mix
        # snapshots and later micro-batches.
        "counts": lambda: SI.stream_interaction_counts(spark, str(landing), str(tmp_path / "c"), 1,
                                                       compact_every=2),
        "latest": lambda: SI.stream_last_interaction(spark, str(landing), str(tmp_path / "l"), 1,
                                                     compact_every=2),
        "hourly": lambda: SI.stream_hourly_channel_counts(spark, str(landing), str(tmp_path / "h"),
                                                          1, compact_every=2),
        "ingest": lambda: SI.stream_ingest_interactions(spark, str(landing), crm.contacts,
                                                        str(tmp_path / "i"), 1),
    }
    feed(pieces, landing, 2)
    for job in jobs.values():
        job()
    feed(pieces, landing, len(pieces))
    got = {name: job() for name, job in jobs.items()}

    distinct = everything.dropDuplicates(["id"])
    counts = distinct.groupBy("contact_id").agg(F.count(F.lit(1)).alias("interactions"))
    assert same_rows(rows_of(got["counts"]), rows_of(counts))
    latest = reports.last_interaction_per_contact(everything)
    assert same_rows(rows_of(got["latest"]), rows_of(latest))
    hourly = (distinct.where(F.col("received_at").isNotNull())
              .groupBy(utc_hour_start(F.col("received_at")).alias("hour_start"), "channel")
              .agg(F.count(F.lit(1)).alias("interactions")))
    assert same_rows(rows_of(got["hourly"]), rows_of(hourly))
    batch = M.classify_interactions(everything, crm.contacts)
    columns = ["id", "contact_id", "channel", "notes", "received_at"]
    clean = batch.where(F.col("reason").isNull()).select(*columns)
    assert same_rows(rows_of(got["ingest"]), rows_of(clean))
    held = SI.quarantined(spark, str(tmp_path / "i"))
    assert same_rows(rows_of(held), rows_of(batch.where(F.col("reason").isNotNull()).select(*columns, "reason")))


def test_stage_move_stream_with_late_moves(spark, tmp_path):
    crm = Crm.load(spark, data_root("odd"))
    # Pieces in order of move_id, so rows with an older moved_at arrive late.
    pieces = land_in_pieces(crm.stage_moves, tmp_path / "pieces", 4, ["move_id"])
    landing, target = tmp_path / "landing", str(tmp_path / "t")
    feed(pieces, landing, 2)
    SM.stream_stage_moves(spark, crm.leads, str(landing), target, 1, compact_every=2)
    feed(pieces, landing, 4)
    got = SM.stream_stage_moves(spark, crm.leads, str(landing), target, 1, compact_every=2)
    expected, rejected = M.apply_stage_moves(crm.leads, crm.stage_moves)
    assert same_rows(rows_of(got), rows_of(expected))
    assert same_rows(rows_of(SM.rejected_moves(spark, target)), rows_of(rejected))


def without_ids(df):
    return rows_of(df.drop("id"))


def test_contact_import_stream_takes_split_and_late_batches(spark, tmp_path):
    """Accepted batches in pieces, mixed up and over two runs end as the batch job leaves them."""
    crm = Crm.load(spark, data_root("sf0.01"))
    expected, rejected, added = M.upsert_contacts(crm.contacts, crm.contact_imports)
    assert added.count() > 0
    # Pieces by row number cut every batch and bring older batches after newer ones.
    landing, target = tmp_path / "landing", str(tmp_path / "t")
    for run in (0, 1):
        for piece in (run, run + 2):
            (crm.contact_imports.where(F.col("row_id") % 4 == piece).coalesce(1)
             .write.mode("append").parquet(str(landing)))
        got = SM.stream_upsert_contacts(spark, crm.contacts, str(landing), target, 1, compact_every=2)
    assert same_rows(without_ids(got), without_ids(expected))
    assert got.select("id").distinct().count() == got.count()
    assert sorted(r.batch_id for r in SM.rejected_batches(spark, target).collect()) == sorted(
        r.batch_id for r in rejected.collect())


def test_contact_import_stream_withdraws_a_batch_found_faulty_later(spark, tmp_path):
    # Made-up import rows: batch 1 looks fine until its second piece repeats an email.
    contacts = spark.createDataFrame([], SM.CONTACTS)
    landing, target = tmp_path / "landing", str(tmp_path / "t")
    sizes = []
    for row_id, batch_id, name in ((1, 1, "Uma"), (2, 2, "Kai"), (3, 1, "Uma again")):
        email = "uma@x" if batch_id == 1 else "kai@x"
        spark.sql(f"""SELECT {row_id}L row_id, {batch_id}L batch_id, '{name}' name, '{email}' email,
                      'Co' company, '1' phone, TIMESTAMP'2024-01-0{batch_id} 00:00:00' loaded_at"""
                  ).write.mode("append").parquet(str(landing))
        sizes.append(SM.stream_upsert_contacts(spark, contacts, str(landing), target).count())
    assert sizes == [1, 2, 1]


STREAMS = {
    "stream_interaction_counts": SI.run_stream_interaction_counts,
    "stream_last_interaction": SI.run_stream_last_interaction,
    "stream_hourly_channel_counts": SI.run_stream_hourly_channel_counts,
    "stream_ingest_interactions": SI.run_stream_ingest_interactions,
    "stream_stage_moves": SM.run_stream_stage_moves,
    "stream_upsert_contacts": SM.run_stream_upsert_contacts,
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_reference_sql(spark, name):
    root = data_root("odd")
    df = STREAMS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_compacted_log_reads_like_the_full_log(spark, tmp_path):
    from larkspur.streaming import changelog as CL
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    path = str(tmp_path / "log")
    for batch in range(7):
        rows = spark.createDataFrame([(k, batch * 10 + k) for k in range(batch % 3, 5)], schema)
        CL.write_changes(rows, path, batch)
        if CL.compaction_due(batch, 3):
            CL.compact(spark, path, schema, ["k"], batch)
    full = CL.read_changes(spark, path, schema)
    expected = {(r.k, r.v) for r in CL.latest_per_key(full, ["k"], [F.col(CL.BATCH).desc()]).collect()}
    assert {(r.k, r.v) for r in CL.current_rows(spark, path, schema, ["k"]).collect()} == expected
    for before in range(8):
        upto = {(r.k, r.v) for r in CL.current_rows(spark, path, schema, ["k"], before).collect()}
        part = CL.read_changes(spark, path, schema, before)
        assert upto == {(r.k, r.v) for r in CL.latest_per_key(
            part, ["k"], [F.col(CL.BATCH).desc()]).collect()}
    assert full.count() == sum(5 - b % 3 for b in range(7))


def test_interaction_ingest_with_more_contacts_than_fit_a_broadcast(spark, tmp_path):
    # Made-up rows: a copy, an unknown contact and an unknown channel.
    landed, target = str(tmp_path / "landing"), str(tmp_path / "t")
    spark.sql("""SELECT * FROM VALUES (1L, 1L, 'Email'), (1L, 1L, 'Email'), (2L, 9L, 'Fax'), (3L, 2L, 'Fax'), (4L, 2L, NULL)
                 AS t(id, contact_id, channel)""").selectExpr(
        "*", "'note' notes", "TIMESTAMP'2024-01-01 00:00:00' received_at").write.parquet(landed)
    contacts = spark.range(1, 5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = SI.stream_ingest_interactions(spark, landed, contacts, target)
        assert sorted(r.id for r in clean.collect()) == [1, 4]
        assert sorted((r.id, r.reason) for r in SI.quarantined(spark, target).collect()) == [
            (2, "unknown_contact"), (3, "bad_channel")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
