"""Publishing classified order lines as a valid table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.sources.sinks import materialize_table
from omspark.sources.storage import cut_lineage

VALID_TABLE = "orderitems_valid"
QUARANTINE_TABLE = "orderitems_quarantine"


def write_quarantine(classified: DataFrame, root: str | None = None) -> DataFrame:
    """Write valid lines and quarantined lines (with reasons) as two tables.

    The classification is materialised once under the checkpoint folder, so
    the two writes read it instead of recomputing the joins. Returns every line
    with its reason: the union of the two tables.
    """
    screened = cut_lineage(classified)
    valid = materialize_table(
        screened.where(F.col("reason").isNull()).drop("reason"), VALID_TABLE, root=root
    )
    quarantined = materialize_table(
        screened.where(F.col("reason").isNotNull()), QUARANTINE_TABLE, root=root
    )
    return valid.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)
