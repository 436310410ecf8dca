"""A join of two live streams over all history: new rows of each side meet the stored rows of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.joins import ROWS_PER_SHARE, dealt_join

EMPLOYEES = "deptno long, empno long, ename string, emp_ts long"
DEPARTMENTS = "deptno long, dname string, dept_ts long"


def start_history_join(emp: DataFrame, dept: DataFrame, folder: str, trigger: dict | None = None, rows_per_share: int = ROWS_PER_SHARE):
    """Write every pair of rows with equal ``deptno`` to ``folder/pairs``, in the batch that brings its later row.

    ``folder/emp`` and ``folder/dept`` keep the rows of all batches.  A batch adds its own and never rewrites older
    ones; run again after a stop, it writes the same files.  Null departments match nothing and are not kept.
    """
    e = emp.select(F.lit(True).alias("is_emp"), "deptno", "empno", "ename", F.col("ts").alias("emp_ts"))
    d = dept.select(F.lit(False).alias("is_emp"), "deptno", "dname", F.col("ts").alias("dept_ts"))
    both = e.unionByName(d, allowMissingColumns=True).where(F.col("deptno").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, name: str, schema: str) -> tuple[DataFrame, DataFrame]:
            """The new rows of a side, saved, and those of the batches before."""
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
            every = batch.sparkSession.read.schema(f"{schema}, batch long").parquet(f"{folder}/{name}")
            return every.where(F.col("batch") == batch_id).drop("batch"), every.where(F.col("batch") < batch_id).drop("batch")

        new_emp, old_emp = stored(batch.where("is_emp").select("deptno", "empno", "ename", "emp_ts"), "emp", EMPLOYEES)
        new_dept, old_dept = stored(batch.where("NOT is_emp").select("deptno", "dname", "dept_ts"), "dept", DEPARTMENTS)
        pairs = dealt_join(new_emp, new_dept.unionByName(old_dept), "deptno", rows_per_share)
        if batch_id:
            pairs = pairs.unionByName(dealt_join(old_emp, new_dept, "deptno", rows_per_share))
        pairs.write.mode("overwrite").parquet(f"{folder}/pairs/batch={batch_id}")

    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
