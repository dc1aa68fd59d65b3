import json
import os
import subprocess
import sys


def test_report_command(sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    env = {
        **os.environ,
        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        # A batch run needs no web UI.
        "PYSPARK_SUBMIT_ARGS": "--master local[4] --conf spark.ui.enabled=false pyspark-shell",
    }
    proc = subprocess.run(
        [sys.executable, "-m", "caseload", "report", "--tables", sf0001, "--out", out],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    summary = json.loads(proc.stdout.strip().splitlines()[-1])
    assert set(summary) == {"aggregated_df", "agg_df", "top_5_confirmed", "highest_mortality_rate", "top_3_active_cases"}
    assert sorted(os.listdir(out)) == sorted(summary)


def test_report_command_from_csv(spark, sf0001, tmp_dir):
    from caseload.sources import tables
    from caseload.sources.csv import csv_sink

    csv_dir = os.path.join(tmp_dir, "observations_csv")
    csv_sink(tables.observations(spark, sf0001), csv_dir)
    env = {
        **os.environ,
        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        # A batch run needs no web UI.
        "PYSPARK_SUBMIT_ARGS": "--master local[4] --conf spark.ui.enabled=false pyspark-shell",
    }
    outs = []
    for extra in ([], ["--csv", csv_dir]):
        out = os.path.join(tmp_dir, f"report{len(outs)}")
        proc = subprocess.run(
            [sys.executable, "-m", "caseload", "report", "--tables", sf0001, "--out", out, *extra],
            capture_output=True, text=True, env=env, timeout=600,
        )
        assert proc.returncode == 0, proc.stderr[-2000:]
        outs.append(json.loads(proc.stdout.strip().splitlines()[-1]))
    assert outs[0] == outs[1]
