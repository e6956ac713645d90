"""The command-line runner executes a named job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow.parquet as pq


def test_cli_writes_job_output():
    repo = Path(__file__).resolve().parents[1]
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "totals")
    env = dict(os.environ, PYTHONPATH=str(repo))
    subprocess.run(
        [sys.executable, "-m", "cellarsync", "total_revenue", f"{os.environ['TEST_DATA_DIR']}/sf0.001",
         "--out", out, "--master", "local[2]"],
        check=True, env=env, cwd=repo, capture_output=True, timeout=300,
    )
    table = pq.read_table(out)
    assert table.column_names == ["rows_used", "total_revenue"] and table.num_rows == 1
