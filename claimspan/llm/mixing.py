"""Mix sources to target weights using hash thresholds instead of a sort.

Each document has a deterministic sampling hash of its id. A source is repeated for as many full
epochs as fit its target, plus a partial epoch of the documents that hash below a threshold. The
threshold comes from a histogram of token counts by source and hash bucket; only the bucket that
crosses the target is subdivided, until it holds a single document. All budgets use the same
hashes, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimspan.llm.joins import unique_column_name
from claimspan.runtime import checkpoint, create_small_dataframe

DRAW_BITS, BUCKET_BITS = 60, 12
# Bounded because per-source totals and thresholds are collected to the driver and broadcast.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float]


@dataclass
class Quota:
    """A source's quota: ``epochs`` full copies, plus one of each row hashed below ``threshold``."""

    source: Source
    budget: float
    source_size: int
    target: float
    epochs: int
    threshold: int = 0


@dataclass(frozen=True)
class Mixture:
    """Sampling quotas for all sources under one or more budgets."""

    quotas: Sequence[Quota]
    id_column: str
    source_column: str
    seed: int

    def assign(
        self, docs: DataFrame, budget: float, mix_column: str = "mix"
    ) -> DataFrame:
        """Add ``mix_column``, a struct of ``source_size``, ``target`` and the row's ``copies``.

        Uses a broadcast join to avoid a shuffle. Sources not in the mixture get zero copies.
        """
        records = [asdict(quota) for quota in self.quotas if quota.budget == budget]
        if self.quotas and not records:
            raise ValueError(f"the mixture was not planned for the budget {budget}")
        schema = (
            "source string, source_size long, target double, epochs int, threshold long"
        )
        quota_column = unique_column_name(docs, f"{mix_column}_quota")
        quotas_df = create_small_dataframe(docs.sparkSession, records, schema).select(
            struct("*").alias(quota_column)
        )
        quota = col(quota_column)
        source = col(self.source_column).cast("string")
        extra_copy = (
            _sampling_hash(self.id_column, self.seed) < quota["threshold"]
        ).cast("int")
        allocation = struct(
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            coalesce(quota["epochs"] + extra_copy, lit(0)).alias("copies"),
        )
        joined_df = docs.join(
            broadcast(quotas_df), source.eqNullSafe(quota["source"]), "left"
        )
        return joined_df.withColumn(mix_column, allocation).drop(quota_column)

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus: each row, with all its columns, once per assigned copy."""
        mix_column = unique_column_name(docs, "mix")
        repeats = explode(array_repeat(lit(0), col(mix_column)["copies"]))
        return (
            self.assign(docs, budget, mix_column)
            .withColumn(mix_column, repeats)
            .drop(mix_column)
        )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles ``pattern`` over sources (in code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate ``budget`` times total size by weight, redistributing excess over a source's cap."""
    weight = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if min([*weight.values(), budget, max_epochs]) < 0:
        raise ValueError("weights, budgets and max_epochs must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    tokens_left = Fraction(budget) * sum(sizes.values())
    weight_left = sum(weight.values())
    for source in sorted(filter(weight.get, sizes), key=lambda s: sizes[s] / weight[s]):
        allocation = tokens_left * weight[source] / weight_left
        targets[source] = min(allocation, Fraction(max_epochs) * sizes[source])
        tokens_left -= targets[source]
        weight_left -= weight[source]
    return targets


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> Mixture:
    """Compute per-source thresholds for each budget, a multiple of the corpus's total ``size``.

    Documents are never split, so a source misses its target by at most half a document. If the
    target falls exactly halfway through a document, that document is included.

    Null is treated as a regular source, and sources without a weight are excluded. A null size
    counts as 0, and a source of size 0 has target 0. Rows with the same id, including null, share a
    hash and are sampled together. Other columns are ignored. Empty input yields an empty mixture.
    """
    doc_sizes_df = checkpoint(
        docs.select(
            col(source_column).cast("string").alias("source"),
            _sampling_hash(id_column, seed).alias("draw"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
        )
    )
    sizes = dict(doc_sizes_df.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"{source_column} has more than {MAX_SOURCES} values; group them first"
        )
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    quotas = [
        Quota(
            source,
            budget,
            sizes[source],
            float(target),
            target // max(sizes[source], 1),
        )
        for budget in dict.fromkeys(budgets)
        for source, target in capped_targets(sizes, weights, budget, max_epochs).items()
    ]
    _set_thresholds(doc_sizes_df, quotas)
    return Mixture(quotas, id_column, source_column, seed)


def _sampling_hash(id_column: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), id_column), 64 - DRAW_BITS)


def _set_thresholds(doc_sizes_df: DataFrame, quotas: Sequence[Quota]) -> None:
    """Refine all quota thresholds in place, one bucket level per pass over the document sizes."""
    remaining = {i: q.target - q.epochs * q.source_size for i, q in enumerate(quotas)}
    remaining = {
        quota_index: tokens for quota_index, tokens in remaining.items() if tokens > 0
    }
    shift = DRAW_BITS
    while remaining:
        shift -= BUCKET_BITS
        next_remaining = {}
        for bucket in _boundary_buckets(doc_sizes_df, quotas, remaining, shift):
            quota, tokens = (
                quotas[bucket.quota],
                remaining[bucket.quota] - bucket.before,
            )
            quota.threshold = bucket.lowest
            if bucket.lowest < bucket.highest:
                next_remaining[bucket.quota] = tokens
            elif 2 * tokens >= bucket.tokens:
                quota.threshold += 1
        remaining = next_remaining


def _boundary_buckets(
    doc_sizes_df: DataFrame,
    quotas: Sequence[Quota],
    remaining: Mapping[int, float],
    shift: int,
) -> list[Row]:
    """Split each unresolved quota's bucket and return the sub-bucket that reaches its target."""
    parent_shift = shift + BUCKET_BITS
    records = [
        {
            "quota": i,
            "of": quotas[i].source,
            "at": quotas[i].threshold >> parent_shift,
            "wanted": tokens,
        }
        for i, tokens in remaining.items()
    ]
    quotas_df = create_small_dataframe(
        doc_sizes_df.sparkSession,
        records,
        "quota int, of string, at long, wanted double",
    )
    in_bucket = expr(f"source <=> `of` AND shiftright(draw, {parent_shift}) = `at`")
    histogram_df = (
        doc_sizes_df.join(broadcast(quotas_df), in_bucket)
        .groupBy("quota", "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("tokens"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    running_total = F.sum("tokens").over(Window.partitionBy("quota").orderBy("bucket"))
    cumulative_df = histogram_df.withColumn("before", running_total - col("tokens"))
    return cumulative_df.filter(
        "before < wanted AND wanted <= before + tokens"
    ).collect()
