"""Paired training and inference jobs: one fits and saves a model, one applies it to new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, size

from claimspan.llm import model_files
from claimspan.llm.clustering import fit_clustering
from claimspan.llm.quantised import integer_vectors
from claimspan.llm.queries import GRID_SCALE, TOXIC_SCORE, is_held_out
from claimspan.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from claimspan.llm.toxic_passages import redact
from claimspan.llm.toxicity import CLEAN, TOXIC, fit_toxicity_model
from claimspan.llm.whitening import fit_whitening
from claimspan.runtime import checkpoint_to_parquet, create_small_dataframe
from claimspan.sources.tables import Source


def train_clustering(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    n_clusters: int = 40,
    dimensions: int = 64,
    iterations: int = 5,
    scale: int = GRID_SCALE,
    seed: int = 2,
) -> DataFrame:
    """Cluster all embeddings, save the centroids to the ``model`` directory, and return them."""
    vectors = checkpoint_to_parquet(
        integer_vectors(EMBEDDINGS.read(spark, source), scale), "vectors"
    )
    clustering = fit_clustering(vectors, n_clusters, dimensions, iterations, seed)
    model_files.save_clustering(spark, model, clustering, scale)
    return clustering.as_table(spark)


def assign_clusters(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Assign every valid vector to its nearest saved centroid, in one pass with no shuffle."""
    clustering, scale = model_files.load_clustering(spark, model)
    return clustering.assign(integer_vectors(EMBEDDINGS.read(spark, source), scale))


def train_whitening(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    n_components: int | None = None,
    scale: int = GRID_SCALE,
) -> DataFrame:
    """Fit and save whitening on distinct embeddings; return explained variance per component."""
    vectors = integer_vectors(EMBEDDINGS.read(spark, source), scale)
    whitening = fit_whitening(
        checkpoint_to_parquet(vectors.select("vector").distinct(), "vectors"),
        n_components,
    )
    model_files.save_whitening(spark, model, whitening, scale)
    variance_rows = [
        {"component": n, "explained": x} for n, x in enumerate(whitening.explained, 1)
    ]
    return create_small_dataframe(
        spark, variance_rows, "component int, explained double"
    )


def project_embeddings(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Whiten every valid vector with a saved model, in one pass with no shuffle.

    Short vectors are zero-padded, as in training. Vectors longer than every training vector
    belong to a different embedding space and are dropped.
    """
    whitening, scale = model_files.load_whitening(spark, model)
    vectors = integer_vectors(EMBEDDINGS.read(spark, source), scale)
    compatible = vectors.filter(size("vector") <= len(whitening.directions))
    return compatible.select(
        "vec_id", whitening.transform(col("vector")).alias("embedding")
    )


def train_toxicity(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Train and save a toxicity classifier; return its flag rate per label on the holdout split."""
    docs = DOCUMENTS.read(spark, source)
    labels = LABELS.read(spark, source)
    classifier = fit_toxicity_model(docs, labels.filter(~is_held_out()))
    model_files.save_toxicity_model(spark, model, classifier)
    is_flagged = classifier.predict(col("text"))["score"] >= TOXIC_SCORE
    predicted = docs.filter(is_held_out()).select(
        "doc_id", is_flagged.cast("int").alias("flagged")
    )
    labelled = predicted.join(labels.filter(col("toxic").isin(CLEAN, TOXIC)), "doc_id")
    return labelled.groupBy("toxic").agg(
        count("*").alias("documents"), avg("flagged").alias("flagged_share")
    )


def redact_toxic_passages(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    min_score: float = TOXIC_SCORE,
    mask: str = "",
) -> DataFrame:
    """Detect and redact each document's toxic passages with a saved classifier."""
    classifier = model_files.load_toxicity_model(spark, model)
    redacted = redact(classifier, col("text"), min_score, mask).alias("redacted")
    return (
        DOCUMENTS.read(spark, source)
        .select("doc_id", redacted)
        .select("doc_id", "redacted.*")
    )


JOBS = (
    train_clustering,
    assign_clusters,
    train_whitening,
    project_embeddings,
    train_toxicity,
    redact_toxic_passages,
)
