import json
import os
import tempfile

from pyspark.sql import functions as F

from rigline.plans import lake as lake_jobs
from rigline.sources import lake


def test_landing_json_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="rigline-land-")
    good = {"summaryDevice": {"jsonData": {"veiculo": 7, "cliente": 1, "protocolo": 83, "data_posicao": 1709512627.25,
                                           "pyaload_diag": {"header": {"session_number": 5}}, "payload_ebs": []}}}
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(json.dumps(good) + "\n")
        f.write('{"summaryDevice": {"jsonData": {"veiculo": 8' + "\n")  # a truncated line, made up for the test
        f.write(json.dumps({"summaryDevice": {}}) + "\n")
    rows = lake.read_positions_json(spark, folder).collect()
    assert [(r.vehicle, r.protocol, r.position_time) for r in rows] == [(7, 83, 1709512627.25)]
    assert rows[0].diag.header.session_number == 5
    assert rows[0].received_at is not None


def test_lake_write_and_window_scan_prunes(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="rigline-lake-"), "lake")
    lake_jobs.run_load_position_lake(spark, sf01, path)
    landed = spark.read.parquet(path)
    assert landed.count() == spark.read.parquet(os.path.join(sf01, "positions.parquet")).count()
    window = lake.scan_window(landed, "2024-03-10 00:00:00", "2024-03-11 00:00:00")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(local_date" in plan
    n = window.count()
    exact = landed.filter((F.col("position_ts") > "2024-03-10 00:00:00") & (F.col("position_ts") <= "2024-03-11 00:00:00")).count()
    assert n == exact > 0


def test_first_arrival_job_is_idempotent(spark, sf01):
    target = os.path.join(tempfile.mkdtemp(prefix="rigline-ins-"), "t")
    lake_jobs.run_first_arrival_positions(spark, sf01, target)
    lake_jobs.run_first_arrival_positions(spark, sf01, target)
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("vehicle", "position_time").distinct().count()
    assert stored.count() == lake_jobs.first_arrival_positions(spark, sf01).count()


def test_late_days_are_found_through_the_log(spark, sf01):
    from rigline.operators import arrivals, safety

    folder = tempfile.mkdtemp(prefix="rigline-log-")
    lake_jobs.run_load_position_lake(spark, sf01, f"{folder}/lake", f"{folder}/log")
    landed, log = spark.read.parquet(f"{folder}/lake"), spark.read.parquet(f"{folder}/log")
    zone = log.filter("zone_label != 'without-gmt'").first().zone_label
    window = ("2024-03-11 06:00:00", "2024-03-12 06:00:00")
    rows = arrivals.late_day_positions(landed, log, *window, [zone])
    positions, zones = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("positions", "vehicle_zones"))
    restaged = safety.restage_late_days(spark, positions, zones, [zone.replace("-", "/")], *window, lookback_days=60)
    known = rows.filter(F.col("received_at") <= window[1]).select(*restaged.columns).distinct()
    assert known.count() == restaged.count() > 0
    assert known.exceptAll(restaged).count() == 0
    days = {r.local_date for r in rows.select("local_date").distinct().collect()}
    assert 0 < len(days) < landed.select("local_date").distinct().count()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "/lake" in line]
    assert scans and all("PartitionFilters: [local_date" in line for line in scans), scans
