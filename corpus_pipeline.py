"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All but the last return the input columns. The mixing stage's output files,
sorted by name, define the training order; encoding preserves the row order within each file.

No stage truncates its input texts, and an empty input yields an empty output. Extra columns,
regardless of name, pass through every stage except the last.
"""

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from daywatch.llm.curriculum import apply_curriculum
from daywatch.llm.pieces import encode_documents
from daywatch.llm.queries import (
    plan_default_curriculum,
    fit_default_toxicity_model,
    read_corpus_table,
    load_tokenizer_from_dir,
)
from daywatch.llm.simhash import drop_near_duplicates
from daywatch.llm.substrings import remove_duplicate_substrings
from daywatch.llm.tables import get_qualified_columns
from daywatch.llm.toxicity import drop_toxic
from daywatch.session import build_session
from daywatch.sources.storage import exists, is_complete
from daywatch.workspace import new_run_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model fitted on all training labels in the data directory.

    Each row is classified independently, including duplicates. Null and empty texts are kept as non-toxic.
    """
    return drop_toxic(docs, fit_default_toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHashes within Hamming distance 2.

    Null and blank texts form one cluster. One copy is kept of each duplicate row and of each text with a null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, updating `n_chars` for edited texts.

    No rows are dropped, even if all their words are. Null and empty texts, and rows with a null id, are unchanged.
    """
    metadata = struct(
        *(
            column
            for name, column in get_qualified_columns(docs).items()
            if name != "text"
        )
    )
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("row")), least_words=50
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum, in training order. A document may be dropped or repeated.

    Null counts as a separate source, and duplicate rows as separate documents. Texts without words are never sampled.
    """
    return apply_curriculum(docs, plan_default_curriculum(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, returning its token ids, token count and decoded text.

    An upsampled document is encoded once per copy. A null or empty text has no token ids.
    """
    return encode_documents(docs, load_tokenizer_from_dir()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def _resolve_stage_dir(spark: SparkSession, output: str, name: str) -> str:
    """Return the stage's completed output directory, or the first unused path if there is none."""
    candidate_dirs = (
        f"{output}/{name}-retry{attempt}" if attempt else f"{output}/{name}"
        for attempt in count()
    )
    return next(
        path
        for path in candidate_dirs
        if is_complete(spark, path) or not exists(spark, path)
    )


def prepare_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages on the documents in `sf_dir` and return each stage's Parquet output directory.

    Rerunning with the same `output` resumes after the last completed stage, so changed input data
    needs a new `output`. Partial output is left in place, and the stage is retried in a sibling directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_dirs = {}
    for name, stage in STAGES:
        stage_dir = stage_dirs[name] = _resolve_stage_dir(spark, output, name)
        if not is_complete(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return stage_dirs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in a new directory in the shared workspace and return the final stage's output."""
    *_, encoded_dir = prepare_corpus(
        spark, sf_dir, new_run_folder(spark, "corpus")
    ).values()
    return spark.read.parquet(encoded_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; a stopped run resumes in it",
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, stage_dir in prepare_corpus(spark, args.data, args.output).items():
        print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
