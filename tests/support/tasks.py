"""Helpers for collecting a whole job's task metrics from the Spark event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def capture_task_metrics(spark, parent):
    """Yield a list that is populated on exit with a metrics dict for each task run in the block."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "tasks").read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd":
            accumulables = event["Task Info"]["Accumulables"]
            tasks.append(
                {metric.get("Name"): metric.get("Update") for metric in accumulables}
            )


def get_metric_values(tasks, metric):
    """Each task's value of one of Spark's own metrics, such as ``input.recordsRead``."""
    return [int(task.get(f"internal.metrics.{metric}", 0)) for task in tasks]


def count_rows_written_after_sort(tasks):
    """Count the rows written to files by tasks that also performed a sort."""
    return sum(
        get_metric_values(
            [task for task in tasks if "sort time" in task], "output.recordsWritten"
        )
    )
