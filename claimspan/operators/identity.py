"""Integer surrogate keys for person hashes: cheaper to store and join, and safer to share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimspan.operators.keys import union_by_name
from claimspan.operators.ranking import with_rank


def get_max_id(*tables: DataFrame) -> int:
    """Return the maximum ``ssn_id`` across the tables, or 0 if there is no positive id."""
    ids = union_by_name([table.select("ssn_id") for table in tables])
    return max(ids.agg(F.max("ssn_id")).first()[0] or 0, 0)


def assign_new_ids(
    hashes: DataFrame, identities: DataFrame, after_id: int
) -> DataFrame:
    """Assign a sequential ``ssn_id`` above ``after_id`` to each ``ssn`` hash not in ``identities``.

    Ids are assigned in hash order, so retries produce the same ids.
    """
    new_hashes = hashes.select("ssn").distinct().join(identities, "ssn", "left_anti")
    return with_rank(new_hashes, ["ssn"]).select(
        (col("rank") + after_id).alias("ssn_id"), "ssn"
    )
