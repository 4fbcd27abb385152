"""A lost store comes back from its backup and the log."""

import datetime as dt

import pytest

from tests.conftest import assert_same, data_dir, rows_of
from uptake.operators import series as S
from uptake.plans import recovery
from uptake.sources.tables import load, read_store


def rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_recovered_store(spark, duck, tables_dir, tmp_path):
    first = recovery.store_recovery_job(spark, tables_dir, root=str(tmp_path))
    assert_same(first, duck, recovery.STORE_RECOVERY_SQL)
    backup = rows(read_store(spark, f"{tmp_path}/backups/20261120"))
    again = recovery.recover_store(spark, f"{tmp_path}/backups/20261120", load(spark, tables_dir, "messages").where("seq >= 1795132800000000"),
                                   f"{tmp_path}/stores/again", f"{tmp_path}/switches", f"{tmp_path}/quarantine")
    assert rows(again) == rows(first)
    assert rows(read_store(spark, f"{tmp_path}/backups/20261120")) == backup
    assert recovery.current_store(spark, f"{tmp_path}/switches") == f"{tmp_path}/stores/again"
    assert {r.error for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} >= {"bad_json", "bad_ts"}


def test_backup_after_all_writes_is_the_store_itself(spark, tmp_path):
    folder = data_dir("sf0.001")
    late = recovery.store_recovery_job(spark, folder, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), root=str(tmp_path))
    assert rows(late) == rows(S.resolve_points(load(spark, folder, "series")))


def test_a_stopped_run_leaves_readers_on_the_old_store(spark, tmp_path, monkeypatch):
    folder, switches = data_dir("sf0.001"), f"{tmp_path}/switches"
    recovery.store_recovery_job(spark, folder, root=str(tmp_path))
    old = recovery.current_store(spark, switches)
    before = rows(read_store(spark, old))

    def stop(*args, **options):
        raise RuntimeError("stopped")

    monkeypatch.setattr(recovery, "write_series", stop)
    with pytest.raises(RuntimeError):
        recovery.recover_store(spark, f"{tmp_path}/backups/20261120", load(spark, folder, "messages"),
                               f"{tmp_path}/stores/new", switches, f"{tmp_path}/quarantine")
    assert recovery.current_store(spark, switches) == old and rows(read_store(spark, old)) == before
