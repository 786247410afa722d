"""Streaming jobs end equal to their batch counterparts, and a restart adds nothing."""

import os
import shutil
import tempfile

import pyarrow as pa
from oracle import assert_same_rows

from blotter.plans import dayparts, periods, stations
from blotter.streaming import jobs


def test_stream_results_equal_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-")
    assert_same_rows(jobs.stream_monthly_counts(spark, sf_small, base=base + "/m").collect(),
                     periods.month_counts(periods.typed(spark, sf_small)).collect())
    assert_same_rows(jobs.stream_street_dayparts(spark, sf_small, base=base + "/d").collect(),
                     dayparts.street_dayparts(spark, sf_small).collect())
    assert_same_rows(jobs.stream_nearest_station_enrich(spark, sf_small, base=base + "/n").collect(),
                     stations.nearest_station(spark, sf_small).collect())


def test_typed_ingest_restart_is_exactly_once(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-")
    first = jobs.stream_typed_ingest(spark, sf_small, base=base).count()
    again = jobs.stream_typed_ingest(spark, sf_small, base=base).count()
    assert first == again == periods.typed(spark, sf_small).count()


def test_first_report_per_id_keeps_one_row_per_id(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-")
    got = jobs.stream_first_report_per_id(spark, sf_small, base=base)
    assert got.count() == got.select("incident_id").distinct().count() == \
        periods.typed(spark, sf_small).select("incident_id").distinct().count()


def test_repeats_in_a_batch_leave_its_first_row():
    rows = pa.RecordBatch.from_pydict({"incident_id": ["b", None, "a", "b", None, "a"], "n": [1, 2, 3, 4, 5, 6]})
    kept = list(jobs.first_of_batch(iter([rows, rows.slice(3), rows.slice(0, 0)])))
    assert [b.column("n").to_pylist() for b in kept] == [[1, 2, 3], [4, 5, 6], []]


def test_late_and_replaced_files_in_folders_all_count(spark, sf_small):
    """Tables as folders of part files: a file dated long ago is taken, and a replaced one counts with its new rows."""
    data, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    sizes = {}
    for table in ("crimes_early", "crimes_recent"):
        os.mkdir(os.path.join(data, table + ".parquet"))
        shutil.copyfile(os.path.join(sf_small, table + ".parquet"), os.path.join(data, table + ".parquet", "a.parquet"))
        sizes[table] = spark.read.parquet(os.path.join(data, table + ".parquet")).count()

    def loaded():
        rows = jobs.incident_incremental_load(spark, data, base=base).collect()
        return {r.source: r.row_count for r in rows}

    assert loaded() == {"early": sizes["crimes_early"], "recent": sizes["crimes_recent"]}
    late = os.path.join(data, "crimes_early.parquet", "b.parquet")
    shutil.copyfile(os.path.join(sf_small, "crimes_early.parquet"), late)
    os.utime(late, (1_000_000_000, 1_000_000_000))
    assert loaded() == {"early": 2 * sizes["crimes_early"], "recent": sizes["crimes_recent"]}
    shutil.copyfile(os.path.join(sf_small, "crimes_recent.parquet"), late)
    assert loaded() == {"early": sizes["crimes_early"] + sizes["crimes_recent"], "recent": sizes["crimes_recent"]}


def test_table_folder_written_anew_counts_once(spark, sf_small):
    """Spark gives the files of a rewritten folder new names; the rows of the files before must not stay."""
    data, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    tables = {"early": "crimes_early", "recent": "crimes_recent"}

    def write(share):
        sizes = {}
        for source, table in tables.items():
            rows = spark.read.parquet(os.path.join(sf_small, table + ".parquet")).where(f"pmod(xxhash64(dr_no), 10) < {share}")
            rows.repartition(2).write.mode("overwrite").parquet(os.path.join(data, table + ".parquet"))
            sizes[source] = rows.count()
        return sizes

    for share in (10, 10, 4):
        expected = write(share)
        for _ in range(2):
            assert {r.source: r.row_count for r in jobs.incident_incremental_load(spark, data, base=base).collect()} == expected


def test_landing_files_moved_away_stay_loaded(spark, sf_small):
    landing, done = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    table, checkpoint = tempfile.mkdtemp(prefix="run-") + "/table", tempfile.mkdtemp(prefix="run-")
    n = spark.read.parquet(os.path.join(sf_small, "crimes_recent.parquet")).count()
    for i in (1, 2):
        shutil.copyfile(os.path.join(sf_small, "crimes_recent.parquet"), os.path.join(landing, f"{i}.parquet"))
        rows = jobs.incremental_load(spark, {"recent": landing}, table, checkpoint).collect()
        assert [(r.source, r.row_count) for r in rows] == [("recent", i * n)]
        shutil.move(os.path.join(landing, f"{i}.parquet"), done)
