"""Writers: stored tables that replace earlier versions, CSV exports and quarantine outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  name: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing what was there, and return the stored table.

    Writing is one atomic job commit; rerunning with the same input rewrites the same rows.
    The returned DataFrame reads the stored files, which also cuts the lineage of long plans.
    With ``name``, the table is also (re)registered in the session catalog under that name,
    dropping an earlier definition, so SQL can query it.
    """
    if partition_by:
        # Gather each partition value's rows before writing, so a task does not write a small
        # file for every value; adaptive execution splits a value that holds too many rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    if name:
        _unregister(spark, name)
        spark.catalog.createTable(name, path=path, source="parquet")
        return spark.table(name)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row, replacing an earlier export.

    ``single_file`` funnels the rows through one task; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store rows set aside by a loader (raw text plus the reason) for later inspection."""
    df.write.mode("overwrite").parquet(path)


def _unregister(spark, name: str) -> None:
    """Forget an earlier registration of ``name`` without touching any files.

    A temporary view or an external table (which is what :func:`replace_table` registers)
    is dropped as metadata only; any other table of that name is left alone and refused.
    """
    if not spark.catalog.tableExists(name):
        return
    table = spark.catalog.getTable(name)
    if table.isTemporary:
        spark.catalog.dropTempView(name)
    elif (table.tableType or "").upper() == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    else:
        raise ValueError(f"{name} is a managed table; choose another name")
