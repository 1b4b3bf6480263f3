"""Python code in tasks must work when the package is not on the workers' path."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# The driver finds the package through sys.path only; workers start in another folder and
# inherit no PYTHONPATH pointing at it, as on a cluster without --py-files.
SCRIPT = f"""
import sys, tempfile
sys.path.insert(0, {REPO!r})
from pyspark.sql import functions as F
from shelfwise.session import local_session
from shelfwise.operators.solve import ridge_solve
spark = local_session("shipping", cores="2", shuffle_partitions=2)
eq = spark.createDataFrame([(0, [2.0, 0.0, 4.0, 2.0, 4.0], 3)], "key int, sums array<double>, n int")
row = ridge_solve(eq, ["key"], 1, F.lit(0.0)).first()
print("solved", round(row["factors"][0], 6), round(row["bias"], 6))
"""


def test_ridge_solver_runs_outside_the_source_folder():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tempfile.mkdtemp(prefix="shelfwise-elsewhere-"),
                          env=env, capture_output=True, text=True, timeout=600)
    assert "solved" in done.stdout, done.stderr[-2000:]
