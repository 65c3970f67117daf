"""Run a caller's SQL statement once per batch, over that batch's rows as a table.

Rather than looping over batches on the driver, the statement is placed in a
LATERAL subquery where the table name is bound to one batch's rows. Catalyst
decorrelates it into a single distributed plan (for a GROUP BY statement, one
aggregate keyed by batch and group). A statement that does not parse or
resolve fails the query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

PROJECT_STATEMENT = "SELECT word, COUNT(1) AS total FROM words GROUP BY word"


def batch_sql(tagged: DataFrame, statement: str = PROJECT_STATEMENT, table: str = "words",
              batch_col: str = "batch_time", columns: tuple[str, ...] = ("word",)) -> DataFrame:
    """``statement`` evaluated for each distinct ``batch_col`` over that batch's ``columns`` as ``table``.

    The result has ``batch_col`` followed by the statement's own columns.
    """
    spark = tagged.sparkSession
    source = f"batch_rows_{uuid.uuid4().hex}"
    tagged.createOrReplaceTempView(source)
    cols = ", ".join(f"t.`{c}`" for c in columns)
    sql = (f"SELECT b.`{batch_col}` AS `{batch_col}`, r.* "
           f"FROM (SELECT DISTINCT `{batch_col}` FROM {source}) b, "
           f"LATERAL (WITH `{table}` AS (SELECT {cols} FROM {source} t WHERE t.`{batch_col}` = b.`{batch_col}`) "
           f"SELECT * FROM ({statement})) r")
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(source)


def batch_sql_writer(statement: str, sink, table: str = "words", batch_col: str = "batch_time",
                     columns: tuple[str, ...] = ("word",)):
    """A ``foreachBatch`` function: run the per-batch statement on each micro-batch and pass the result to ``sink``."""
    def run(micro_batch: DataFrame, batch_id: int) -> None:
        sink(batch_sql(micro_batch, statement, table, batch_col, columns), batch_id)
    return run
