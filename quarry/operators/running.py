"""Running totals over a whole table without putting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed


def with_running_total(rows: DataFrame, order: list[str], value: str, name: str, by: str | None = None) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over all rows ahead in ``order``.

    With ``by`` (a column without nulls) each of its values has totals of its
    own.  Rows are range-partitioned, so a value that holds most of the table
    is spread over many partitions; only one sum per partition and value is
    ordered globally.  ``order`` should tell all different rows apart.  An
    empty table stays empty; a null ``value`` counts as 0.
    """
    groups = [by] if by else []
    parts = checkpointed(
        rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()))
    ahead = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (parts.groupBy("_part", *groups).agg(F.sum(value).alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(sums, ["_part", *groups])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_before"))
