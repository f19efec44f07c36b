"""Capture the Spark event log for a ``with`` block to inspect task metrics and query plans."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEventLog(list[dict]):
    def shuffled_rows(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def written_rows(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self if "Task Metrics" in event
        )
        return sum(
            metrics["Output Metrics"]["Records Written"] for metrics in task_metrics
        )

    def most_rows_received(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        task_metrics = (
            event["Task Metrics"] for event in self if "Task Metrics" in event
        )
        return max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )

    def scans(self, table: str) -> list[dict[str, str]]:
        """Return ``PushedFilters``, ``ReadSchema``, etc. for every planned scan of a table, including eager scans."""

        def find_scans(node: dict) -> Iterator[dict]:
            if f"/{table}.parquet" in node["metadata"].get("Location", ""):
                yield node["metadata"]
            for child in node["children"]:
                yield from find_scans(child)

        plans = (
            event["sparkPlanInfo"]
            for event in self
            if event["Event"].endswith("SQLExecutionStart")
        )
        return [scan for plan in plans for scan in find_scans(plan)]


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[SparkEventLog]:
    """Capture the Spark events emitted in a ``with`` block. The yielded log is populated only after the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    events = SparkEventLog()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        yield events
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))
