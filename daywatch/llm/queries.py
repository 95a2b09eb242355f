"""Run the corpus operators on a data directory, each with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from daywatch.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    build_training_order,
)
from daywatch.llm.exact_search import exact_top_k
from daywatch.llm.graph_search import search_graph
from daywatch.llm.language_id import fit_language_classifier, identify_languages
from daywatch.llm.language_model import (
    count_corpus,
    fit_mixture_weights,
    score_documents,
)
from daywatch.llm.neighbour_graph import build_neighbour_graph
from daywatch.llm.pieces import PieceTokenizer, encode_documents, load_tokenizer
from daywatch.llm.simhash import find_near_duplicate_groups
from daywatch.llm.substrings import remove_duplicate_substrings
from daywatch.llm.texts import sanitize_text
from daywatch.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from daywatch.llm.vectors import is_valid_vector
from daywatch.sources.storage import size_in_bytes
from daywatch.workspace import materialize

TOKENIZER_FILE = "piece_bpe_32k.model"

# Weights at the start, middle and end of training: decreasing, increasing and constant. Their means are 3, 1 and 2.
SCHEDULE_SHAPES = ((4, 3, 2), (0.5, 0.75, 2), (2, 2, 2))

_MIN_SPLIT_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small for Spark to split across cores, as rows are slow to process.

    Text rows are wide, so this also sets a small Arrow batch size unless the session has one configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        len(df.inputFiles()) < parallelism
        and size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in a fold. Folds use the CRC32 of the id, so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_tokenizer_from_dir(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out 20% of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def plan_default_curriculum(documents: DataFrame) -> DataFrame:
    """Plan a budget of 1.5 times the corpus in at most two epochs, assigning schedules to sources round-robin."""
    return plan_curriculum(
        documents,
        assign_schedules_round_robin(documents, SCHEDULE_SHAPES),
        budget_ratio=1.5,
        most_epochs=2,
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth vector, using a graph of all vectors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_graph(
        embeddings.filter("vec_id % 20 = 0"),
        build_neighbour_graph(embeddings),
        count=20,
    )


def curriculum_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training order, with its source's target.

    Rows with null or duplicate ids are reported individually, like any other row.
    """
    plan = materialize(
        plan_default_curriculum(read_corpus_table(spark, data_dir, "documents"))
    )
    samples_by_slot = materialize(build_training_order(plan)).groupBy("slot")
    slot_stats = samples_by_slot.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    shares = plan.join(slot_stats, "slot", "left").fillna(0, "taken")
    return shares.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the held-out 25%."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 50+ words; return each document's removed word count and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), least_words=50
    )
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained without the held-out 10%."""
    held_out = in_fold(10, 0)
    corpus = count_corpus(
        read_corpus_table(spark, data_dir, "documents"), learn_from=~held_out, order=2
    )
    scored = score_documents(corpus, fit_mixture_weights(corpus))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer_from_dir()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_default_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def quantized_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches of every fiftieth vector by integer inner product, quantizing in steps of 1/256."""
    quantized_embedding = transform(
        "embedding", lambda x: floor(x.cast("double") * 256)
    )
    quantized = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(is_valid_vector())
        .withColumn("embedding", quantized_embedding)
    )
    return exact_top_k(quantized.filter("vec_id % 50 = 0"), quantized, count=5)
