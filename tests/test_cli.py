import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_run_writes_the_job_result(spark, small, tmp_path):
    out = f"{tmp_path}/gold"
    env = dict(os.environ, PYTHONPATH=ROOT)
    subprocess.run(
        [sys.executable, "-m", "vintage", "run", "daily_rollup", small, out],
        check=True, env=env, cwd=str(tmp_path), timeout=600, capture_output=True,
    )
    from vintage.jobs import gold

    assert spark.read.parquet(out).count() == gold.daily_rollup(spark, small).count()


def test_list_names_every_job():
    env = dict(os.environ, PYTHONPATH=ROOT)
    text = subprocess.run([sys.executable, "-m", "vintage", "list"], check=True, env=env, capture_output=True, text=True, timeout=120).stdout
    assert "daily_rollup:" in text and "merge_newer:" in text and "temperature_nowcast_model:" in text
