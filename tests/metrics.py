"""Context managers that collect scan, shuffle and memory metrics from a temporary Spark event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


def _iter_row_counters(node, marker):
    if node["nodeName"].startswith("Scan parquet") and marker in str(node["metadata"]):
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from _iter_row_counters(child, marker)


@contextmanager
def _capture_events(spark):
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events.extend(map(json.loads, Path(log_dir, "events").read_text().splitlines()))


@contextmanager
def scans_of(spark, marker):
    """Yield a list populated on exit with the row count of each executed Parquet scan with `marker` in its metadata."""
    scans, row_counts = [], Counter()
    with _capture_events(spark) as events:
        yield scans
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        accumulator_id
        for plan in plans
        for accumulator_id in _iter_row_counters(plan, marker)
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    for update in (
        update
        for task in tasks
        for update in task["Accumulables"]
        if update["ID"] in accumulator_ids
    ):
        row_counts[update["ID"]] += int(update["Update"])
    scans.extend(row_counts.values())


@contextmanager
def shuffles_of(spark):
    """Yield a Counter populated on exit with the shuffle `rows` and `bytes` written in the block."""
    totals = Counter()
    with _capture_events(spark) as events:
        yield totals
    for metrics in (
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ):
        totals.update(
            rows=metrics["Shuffle Records Written"],
            bytes=metrics["Shuffle Bytes Written"],
        )


@contextmanager
def memory_of(spark):
    """Yield a list populated on exit with each task's peak execution memory (sorts, aggregations, joins) in bytes."""
    peaks = []
    with _capture_events(spark) as events:
        yield peaks
    peaks.extend(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )
