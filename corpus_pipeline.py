"""Pipeline that turns raw documents into training batches using the ``claimspan.llm`` operators.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including any extra ones. Every stage processes texts without truncation and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, length, when

from claimspan.llm.jaccard_join import remove_near_duplicates
from claimspan.llm.joins import unique_column_name
from claimspan.llm.language_id import fit_known_grams, fit_language_model
from claimspan.llm.line_dedup import remove_repeated_lines
from claimspan.llm.mixing import plan_mixture, word_count
from claimspan.llm.packing import pack_batches
from claimspan.llm.queries import MAX_EPOCHS, MIX_BUDGET, SHORT_RUNS, SOURCE_WEIGHTS
from claimspan.llm.tables import DOCUMENTS
from claimspan.llm.tokens import token_count
from claimspan.runtime import new_folder

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts in unknown languages.

    A text is dropped if it is null, has no letters, is a near tie between languages, or has far
    more unknown n-grams than held-out texts. One or two foreign words, or a language closely
    related to a known one, may go undetected. A null ``lang`` is filled with the prediction.
    If no documents are labelled, every text containing a letter is kept. Duplicate rows are kept
    or dropped together, and nulls in other columns have no effect.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "guess")
    pred = col(pred_col)
    pred_expr = fit_known_grams(docs).screen(model, col("text"))
    # explode() evaluates the prediction once; Spark would inline a plain column into the filter.
    predicted_df = docs.withColumn(pred_col, explode(array(pred_expr)))
    accepted_df = predicted_df.filter(
        pred["is_familiar"] & (pred["score"] >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", coalesce("lang", pred["lang_pred"])).drop(
        pred_col
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Runs of one or two lines qualify if they are long, occur in many documents, or form a full text.
    ``n_chars`` is recomputed for shortened texts. Null or blank input texts and rows with a null
    ID are unchanged. Duplicate rows count as one document and have the same lines removed.
    """
    runs_col = unique_column_name(docs, "removed_runs")
    is_modified = F.size(runs_col) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    deduped_df = remove_repeated_lines(
        docs, runs_column=runs_col, short_runs=SHORT_RUNS
    )
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(runs_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Null or blank texts and rows with null IDs are not clustered.
    """
    return remove_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so every source meets its target word count.

    A null source is its own group, null text has no words, and rows sharing an ID are sampled together.
    """
    size = word_count(col("text"))
    return plan_mixture(docs, size, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS).take(
        docs, MIX_BUDGET
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token in the mixture to a batch; ``fill_batches`` then builds the token arrays.

    Duplicate rows and null IDs are packed normally. A null or empty text yields one row with no
    batch. Chunks of equal length are ordered by a hash of their ID, so the output is deterministic.
    """
    return pack_batches(docs, token_count(col("text")))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result as Parquet under a new ``output_dir``."""
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
