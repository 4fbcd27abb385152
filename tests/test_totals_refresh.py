"""A new download of weekly totals against the imported table. The totals are made up for the test."""

import sqlite3
from pathlib import Path

import pytest

from uptake import schemas
from uptake.plans.ingest import import_countme, refresh_countme
from uptake.sources.tables import read_countme


def row(week, hits=1, variant="cloud"):
    return ("Nimbus", "epel-9", week, hits, "9", variant, None, 1, "x86_64")


BEFORE = [row(1), row(2), row(2), row(3, None), row(4, 2, None), row(5)]
AFTER = [row(2), row(3, None), row(4, 2, None), row(4, 2, None), row(5, 1, "container"), row(6, 7)]


def files(table):
    return {(p.parent.name, p.name) for p in Path(table).glob("*/*.parquet")}


def test_only_changed_weeks_are_written(spark, tmp_path):
    table = f"{tmp_path}/table"
    spark.createDataFrame(BEFORE, schemas.COUNTME).write.partitionBy("weeknum").parquet(table)
    old, download = files(table), spark.createDataFrame(AFTER, schemas.COUNTME)
    got = {r.weeknum: tuple(r)[1:] for r in refresh_countme(spark, download, table).collect()}
    assert got == {1: ("gone", 1, 0, 1, 0), 2: ("changed", 2, 1, 2, 1), 3: ("same", 1, 1, 0, 0), 4: ("changed", 1, 2, 2, 4),
                   5: ("changed", 1, 1, 1, 1), 6: ("new", 0, 1, 0, 7)}
    columns = [f.name for f in schemas.COUNTME.fields]
    assert sorted(map(repr, map(tuple, read_countme(spark, table).select(columns).collect()))) == sorted(map(repr, AFTER))
    assert {f for f in files(table) & old} == {f for f in old if f[0] == "weeknum=3"}
    assert {r.status for r in refresh_countme(spark, download, table).collect()} == {"same"}


@pytest.mark.parametrize("value", ["--5", "many", 2.5, 1e300])
def test_a_value_that_does_not_fit_stops_before_any_change(spark, tmp_path, value):
    source, table = f"{tmp_path}/totals.db", f"{tmp_path}/table"
    names = [f.name for f in schemas.COUNTME.fields]
    with sqlite3.connect(source) as con:
        con.execute(f"CREATE TABLE countme_totals ({', '.join(names)})")
        con.execute("INSERT INTO countme_totals VALUES (?,?,?,?,?,?,?,?,?)", row(1))
    import_countme(spark, source, table)
    before = files(table)
    with sqlite3.connect(source) as con:
        con.execute("INSERT INTO countme_totals VALUES (?,?,?,?,?,?,?,?,?)", row(2, value))
    with pytest.raises(Exception, match="not a whole number"):
        refresh_countme(spark, read_countme(spark, source), table)
    assert files(table) == before
