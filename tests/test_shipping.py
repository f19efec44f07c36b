"""Test that jobs run on Python workers that do not have the library installed."""

import os
import subprocess
import sys
from pathlib import Path

import tillhouse

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from tillhouse.session import build_session
from tillhouse.streaming.monitors import stream_rule_monitor
assert stream_rule_monitor(build_session("local[1]", {"spark.sql.shuffle.partitions": "1"}), sys.argv[2]).count()
"""


def test_library_is_distributed_to_workers(sample, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", JOB, Path(tillhouse.__file__).parents[1], sample]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
