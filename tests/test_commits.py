"""Write-once commits: unmarked attempts are invisible, committed keys are not rewritten."""

from larkspur.sources import commits as C


def test_unmarked_attempt_is_ignored_and_nothing_is_removed(spark, tmp_path):
    folder = str(tmp_path / "log")
    # An attempt left behind by a stopped run: data but no commit marker.
    spark.range(5).write.parquet(f"{folder}/000001/0000-stopped")
    assert C.committed_folders(spark, folder) == []
    C.commit(spark, spark.range(3), folder, "000001")
    assert C.read_committed(spark, folder).count() == 3
    assert (tmp_path / "log" / "000001" / "0000-stopped").exists()


def test_committed_key_is_written_once(spark, tmp_path):
    folder = str(tmp_path / "log")
    first = C.commit(spark, spark.range(3), folder, "a")
    again = C.commit(spark, spark.range(10), folder, "a")
    assert first == again and C.read_committed(spark, folder).count() == 3
    C.commit(spark, spark.range(4), folder)
    assert C.read_committed(spark, folder).count() == 7
    assert len(C.committed_folders(spark, folder)) == 2
