"""Two live streams joined where their rows share an activity session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.windows import joined_spans, session_cells
from gaugeflow.streaming.running import Before, start_steps

EVENT = ["is_emp", "deptno", "ts", "empno", "ename", "dname"]


def placed_events(events: DataFrame, gap_ms: int) -> DataFrame:
    """Events of both kinds with the bounds of their department's session."""
    cells = joined_spans(session_cells(events, gap_ms, [], "deptno"), gap_ms, "deptno")
    ends = cells.groupBy("deptno", "session_start").agg((F.max("last") + gap_ms).alias("session_end"))
    bounds = cells.select("deptno", "cell", "session_start").join(ends, ["deptno", "session_start"])
    return events.withColumn("cell", F.floor(F.col("ts") / gap_ms)).join(bounds, ["deptno", "cell"]).drop("cell")


def session_pairs(placed: DataFrame) -> DataFrame:
    """Every employee event with every department event of its session."""
    session = ["session_start", "session_end", "deptno"]
    emp = placed.where("is_emp").select(*session, "empno", "ename", F.col("ts").alias("emp_ts"))
    return emp.join(placed.where("NOT is_emp").select(*session, "dname", F.col("ts").alias("dept_ts")), session)


def start_session_join(emp: DataFrame, dept: DataFrame, gap_ms: int, folder: str, trigger: dict | None = None, delay_ms: int = 10_000):
    """Join both streams by department and session; pairs go to ``folder/pairs`` once their session has closed.

    Event time has come as far as the slower stream has, less ``delay_ms`` for rows out of order.  ``folder/open`` keeps
    the events of open sessions, and ``folder/feed`` how far each stream is.
    """

    def events(rows: DataFrame, is_emp: bool, *columns: str) -> DataFrame:
        return rows.where(F.col("deptno").isNotNull()).select(F.lit(is_emp).alias("is_emp"), "deptno", "ts", *columns)

    both = events(emp, True, "empno", "ename").unionByName(events(dept, False, "dname"), allowMissingColumns=True)

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        rows, feed = batch.select(EVENT), batch.groupBy("is_emp").agg(F.max("ts").alias("newest"))
        if before("open") is not None:
            rows = rows.unionByName(before("open"))
            feed = feed.unionByName(before("feed")).groupBy("is_emp").agg(F.max("newest").alias("newest"))
        streams, slower = feed.agg(F.count("*"), F.min("newest")).first()
        # Until both streams have begun, nothing closes.
        closed = F.col("session_end") <= slower - delay_ms if streams == 2 else F.lit(False)
        placed = placed_events(rows, gap_ms)
        return {"feed": feed, "open": placed.where(~closed).select(EVENT), "pairs": session_pairs(placed.where(closed))}

    return start_steps(both, step, folder, trigger)
