"""Test helpers for temporary Spark config overrides, execution inspection and fault injection."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from uuid import uuid4


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text. After an action on the DataFrame, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def jobs_started(spark):
    """Yield a function that counts the Spark jobs started inside the ``with`` block."""
    sc, job_group = spark.sparkContext, uuid4().hex

    def count_jobs():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield count_jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    )
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def corrupt_files(files):
    for file in files:
        file.write_text(
            "deliberately corrupted for a test, so that reading it would fail"
        )


def crash_once_after(monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        monkeypatch.undo()
        raise ConnectionError("a made-up crash")

    monkeypatch.setattr(target, method_name, call_then_raise)
