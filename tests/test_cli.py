from uptake import cli


def test_jobs_cover_the_reports():
    names = set(cli.jobs())
    assert {"weekly_hits", "image_stats", "ingest_batch_job", "resolve_points",
            "all_sensors_job", "dashboard_queries"} <= names
    assert "all_sensor_messages" not in names and "sensor_job" not in names


def test_main_writes_the_result(spark, tables_dir, tmp_path):
    out = str(tmp_path / "share")
    cli.main(["release_share", tables_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["target_id", "version", "hits", "share"]
