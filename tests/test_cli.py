"""The command line lists every job by name."""

import os
import subprocess
import sys

from strata.plans.catalog import QUERIES


def test_list_names_every_job():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "strata", "--list"], capture_output=True,
                         text=True, check=True, cwd=root, timeout=120).stdout.split()
    assert out == sorted(QUERIES)
