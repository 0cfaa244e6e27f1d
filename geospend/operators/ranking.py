"""Top-N ranking of entities within each group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_n_per_group(
    totals: DataFrame, group_col: str, entity_col: str, amount_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``amount_col``, ranked from 1 in ``position``.

    Ties are broken by ascending ``entity_col``. Spark applies the limit within each partition
    before the shuffle, so no single task has to process all rows of a large group.
    """
    window = Window.partitionBy(group_col).orderBy(desc(amount_col), entity_col)
    return totals.withColumn("position", row_number().over(window)).filter(
        f"position <= {n:d}"
    )
