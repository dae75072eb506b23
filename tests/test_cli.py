"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from starboard.__main__ import main
from starboard.jobs import JOBS

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    env = {**os.environ, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-m", "starboard", "top_reviewers", f"{data_root}/sf0.01",
                           "--out", out, "--master", "local[2]"],
                          cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == 10
