"""The persistent identity map (SSN hash to surrogate ID) shared by the claims and wage loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from claimspan.functions.parsing import is_non_empty
from claimspan.operators.claims_feed import field
from claimspan.operators.identity import get_max_id, assign_new_ids
from claimspan.operators.keys import (
    KeyViolationError,
    check_key,
    union_by_name,
    bloom_filter_by_keys,
)
from claimspan.runtime import checkpoint
from claimspan.sources.tables import (
    CLAIM_WEEKS,
    CLAIMS_FEED,
    PERSON_IDS,
    WAGE_FEED,
    Source,
    Table,
)
from claimspan.sources.warehouse import Warehouse

# Maximum ID in the initial panel, which may contain people missing from the identity map. All later
# IDs are in the map, so this high-water mark is computed once to avoid rescanning the panel.
HIGHEST_PANEL_ID = Table("highest_panel_id", {"ssn_id": "bigint"})
TAKEN_ID = "taken_id"


def _read_highest_panel_id(store: Warehouse) -> DataFrame:
    panel_available = store.has(CLAIM_WEEKS) or store.can_start(CLAIM_WEEKS)
    if panel_available and not store.has(HIGHEST_PANEL_ID):
        panel = store.read_or_start(CLAIM_WEEKS)
        if (
            store.has(PERSON_IDS)
            and store.can_start(PERSON_IDS)
            and not store.has(CLAIM_WEEKS)
        ):
            _check_id_collisions(store, panel)
        store.replace(HIGHEST_PANEL_ID, panel.agg(F.max("ssn_id").alias("ssn_id")))
    return store.read_or_start(HIGHEST_PANEL_ID)


def _check_id_collisions(store: Warehouse, panel: DataFrame) -> None:
    """Raise if the panel uses IDs that earlier loads assigned before the panel was available."""
    initial_ids = PERSON_IDS.read(store.spark, store.source)
    assigned_ids = store.read(PERSON_IDS).join(
        initial_ids, list(PERSON_IDS.columns), "left_anti"
    )
    if collision_count := assigned_ids.join(panel, "ssn_id", "left_semi").count():
        raise KeyViolationError(
            f"{collision_count} ids of the starting panel were since given to other people"
        )


def _extend_identity_map(
    store: Warehouse, hashes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Write and return new IDs for hashes missing from ``candidates``, a subset of the map.

    The map is written before any table uses the new IDs, so a restarted load reuses them.
    New IDs always exceed those in the map and the panel, regardless of the calling job. A
    high-water mark is saved so that the max ID query can skip files containing only older IDs.
    """
    existing_ids = store.read_or_start(PERSON_IDS)
    high_water_mark = store.noted(TAKEN_ID)
    max_id = max(
        get_max_id(
            existing_ids.filter(f"ssn_id > {high_water_mark}"),
            _read_highest_panel_id(store),
        ),
        high_water_mark,
    )
    if max_id and not (store.has(PERSON_IDS) or store.can_start(PERSON_IDS)):
        raise FileNotFoundError(
            f"ids are in use, but {store.source} has no {PERSON_IDS.name}"
        )
    new_ids = assign_new_ids(hashes, candidates, max_id)
    if not store.has(PERSON_IDS):
        store.replace(PERSON_IDS, existing_ids.unionByName(new_ids))
    elif not new_ids.isEmpty():
        store.append(PERSON_IDS, new_ids)
    if max_id > high_water_mark:
        store.note(TAKEN_ID, max_id)
    return new_ids


def register_people(store: Warehouse, hashes: DataFrame) -> DataFrame:
    """Assign an ID to every new ``ssn``, then write and return the full identity map."""
    _extend_identity_map(store, hashes, store.read_or_start(PERSON_IDS))
    return store.read(PERSON_IDS)


def register_delivery(store: Warehouse, hashes: DataFrame) -> DataFrame:
    """Assign IDs to the new hashes in a small batch and return the batch's subset of the map.

    The map is scanned once through a Bloom filter, so only rows that may match ``hashes`` are
    kept and shuffled.
    """
    candidates = checkpoint(
        bloom_filter_by_keys(store.read_or_start(PERSON_IDS), hashes, "ssn")
    )
    return candidates.unionByName(_extend_identity_map(store, hashes, candidates))


def assign_person_ids(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Extend the identity map with an ID for every new SSN hash in the claims or wage feed.

    Returns each hash with its current ID, its ID in the source, and flags for the feeds it is in.
    """
    store = Warehouse(spark, warehouse, source)
    claims = CLAIMS_FEED.read(spark, source).select(
        field("ssn"), lit(True).alias("claimed")
    )
    wages = WAGE_FEED.read(spark, source).select("ssn", lit(False).alias("claimed"))
    feed_hashes = checkpoint(
        union_by_name([claims, wages])
        .filter(is_non_empty(col("ssn")))
        .groupBy("ssn")
        .agg(
            expr("bool_or(claimed) AS in_claims"),
            expr("bool_or(NOT claimed) AS in_wages"),
        )
    )
    identities = register_people(store, feed_hashes)
    for key in PERSON_IDS.columns:
        check_key(identities, [key], PERSON_IDS.name)
    source_ids = PERSON_IDS.read(spark, source).withColumnRenamed(
        "ssn_id", "old_ssn_id"
    )
    return (
        identities.join(source_ids, "ssn", "left")
        .join(feed_hashes, "ssn", "left")
        .fillna(False, ["in_claims", "in_wages"])
    )
