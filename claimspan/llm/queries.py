"""Jobs that run each operator over a full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    posexplode,
)

from claimspan.llm.clustering import fit_clustering
from claimspan.llm.graph_search import build_index
from claimspan.llm.jaccard_join import find_duplicate_clusters
from claimspan.llm.kd_search import exact_top_k
from claimspan.llm.language_id import fit_language_model
from claimspan.llm.line_dedup import ShortRunRule, remove_repeated_lines
from claimspan.llm.mixing import plan_mixture, repeating_weights, word_count
from claimspan.llm.packing import fill_batches, pack_batches
from claimspan.llm.quality import fit_quality_model
from claimspan.llm.quantised import integer_vectors
from claimspan.llm.site_templates import extract_main_text
from claimspan.llm.suffix_dedup import remove_repeated_substrings
from claimspan.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from claimspan.llm.tokens import token_count, token_ids
from claimspan.llm.toxicity import fit_toxicity_model
from claimspan.llm.whitening import fit_whitening
from claimspan.runtime import checkpoint, checkpoint_to_parquet
from claimspan.sources.tables import Source

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
MIN_QUALITY, TOXIC_SCORE = 0.5, 0.5
GRID_SCALE = 256
# The end-of-text token of the default vocabulary, which never appears in encoded text.
PAD_TOKEN = 50_256
SHORT_RUNS = ShortRunRule(min_words=50, min_documents=10)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def predict_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every document's language, training on 80% and holding out the rest."""
    docs = DOCUMENTS.read(spark, source)
    held_out = is_held_out()
    prediction = fit_language_model(docs.filter(~held_out)).predict(col("text"))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*")


def join_similar_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster near-duplicates at a word 5-gram Jaccard threshold of 0.8 and count their matches."""
    return find_duplicate_clusters(DOCUMENTS.read(spark, source))


def deduplicate_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate runs of three lines or 50+ words, whole texts, and lines in 10+ documents."""
    return remove_repeated_lines(
        DOCUMENTS.read(spark, source), short_runs=SHORT_RUNS
    ).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_runs, 0L, (n, run) -> n + run.last - run.first + 1) AS n_lines_removed",
        "CAST(size(removed_runs) AS long) AS n_runs",
    )


def extract_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    articles = extract_main_text(PAGES.read(spark, source))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "template_chars", "markup_chars"
    )


def mix_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Mix sources weighted 5:2:1 to 150% of the word count, using each document at most twice."""
    size = word_count(col("text")).alias("size")
    doc_sizes = checkpoint(
        DOCUMENTS.read(spark, source).select("doc_id", "source", size)
    )
    mixture = plan_mixture(
        doc_sizes, col("size"), SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS
    )
    return mixture.assign(doc_sizes, MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def deduplicate_substrings(spark: SparkSession, source: Source) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document, and hash the remaining text."""
    return remove_repeated_substrings(DOCUMENTS.read(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pack_documents(
    spark: SparkSession, source: Source, vocabulary: str | None = None
) -> DataFrame:
    """Assign all documents' tokens to batches using 16 optimally chosen sequence lengths."""
    return pack_batches(
        DOCUMENTS.read(spark, source), token_count(col("text"), vocabulary)
    )


def batch_documents(
    spark: SparkSession,
    source: Source,
    vocabulary: str | None = None,
    pad_token: int = PAD_TOKEN,
) -> DataFrame:
    """Pack all documents and fill each batch with padded token ids, ready for training."""
    docs = DOCUMENTS.read(spark, source)
    tokens = token_ids(col("text"), vocabulary)
    return fill_batches(
        pack_documents(spark, source, vocabulary), docs, tokens, pad_token
    )


def find_near_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Search the graph index for every 20th vector's top 20 neighbours by inner product."""
    vectors = EMBEDDINGS.read(spark, source)
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def score_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document with a weakly supervised classifier and flag the ones to keep."""
    docs = DOCUMENTS.read(spark, source)
    scored = docs.select(
        "doc_id", fit_quality_model(docs).predict(col("text")).alias("rating")
    )
    return scored.select("doc_id", "rating.*").withColumn(
        "keep", col("score") >= MIN_QUALITY
    )


def find_exact_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find every 100th vector's exact top 10 neighbours by quantised inner product."""
    vectors = EMBEDDINGS.read(spark, source)
    return exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def cluster_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every 64-dimensional vector to one of 40 clusters and report their inertia."""
    vectors = checkpoint_to_parquet(
        integer_vectors(EMBEDDINGS.read(spark, source), GRID_SCALE), "vectors"
    )
    clustering = fit_clustering(
        vectors, n_clusters=40, dimensions=64, iterations=5, seed=2
    )
    assignments = checkpoint(clustering.assign(vectors))
    inertias = checkpoint(
        assignments.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    )
    total_inertia = inertias.agg(F.sum("inertia")).first()[0]
    clusters = clustering.as_table(spark).join(inertias, "cluster")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    enriched = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(*assignments.columns, *cluster_stats.columns[1:])


def whiten_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Whiten every vector along the top four principal components of the distinct vectors."""
    vectors = integer_vectors(EMBEDDINGS.read(spark, source), GRID_SCALE)
    distinct = checkpoint_to_parquet(vectors.select("vector").distinct(), "vectors")
    whitening = fit_whitening(distinct, n_components=4)
    projected = vectors.select(
        "vec_id",
        whitening.centre.scaled_deviation(col("vector")).alias("deviation"),
        whitening.transform(col("vector")).alias("coordinates"),
    )
    explained_variance = lit(whitening.explained.tolist()).cast("array<double>")
    return projected.select(
        "*", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.centre.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(explained_variance, "place").alias("explained"),
        lit(whitening.identity_error(distinct)).alias("identity_error"),
    )


def score_toxicity(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document's toxicity with a model fitted on labels from the 80% training split."""
    docs = DOCUMENTS.read(spark, source)
    model = fit_toxicity_model(docs, LABELS.read(spark, source).filter(~is_held_out()))
    prediction = model.predict(col("text")).alias("rating")
    return docs.select("doc_id", is_held_out().alias("held_out"), prediction).select(
        "doc_id",
        "held_out",
        "rating.score",
        (col("rating.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "rating.n_windows",
        "rating.toxic_windows",
    )


JOBS = (
    predict_languages,
    join_similar_documents,
    deduplicate_lines,
    extract_articles,
    mix_sources,
    deduplicate_substrings,
    pack_documents,
    batch_documents,
    find_near_neighbours,
    score_quality,
    find_exact_neighbours,
    cluster_embeddings,
    whiten_embeddings,
    score_toxicity,
)

# DuckDB SQL reference implementations of two of the jobs, for tests on small tables.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number AS first, list(number) OVER three AS numbers,
           list(bare) OVER three AS ahead, count(*) OVER (PARTITION BY doc_id) AS n_lines
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), windows AS (
    SELECT doc_id, first, numbers[size] AS last, ahead[1:size] AS content, size, n_lines
    FROM filled JOIN (VALUES (1), (2), (3)) AS sizes(size) ON size <= len(ahead)
), repeats AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
        AND (size IN (3, n_lines)
             OR len(regexp_extract_all(array_to_string(content, ' '), '[^\x20\x09-\x0D]+')) >= 50
             OR count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10)
), deleted AS (
    SELECT doc_id, number, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
    FROM (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number FROM repeats)
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (run IS NULL), '')
       END AS text,
       count(run) AS n_lines_removed,
       count(DISTINCT run) AS n_runs
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""

EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_zip(asked.vector, other.vector) AS pairs,
           coalesce(list_sum([p[1] * p[2] FOR p IN pairs]), 0)::BIGINT AS score
    FROM whole AS asked JOIN whole AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
