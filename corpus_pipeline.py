"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the last preserve
their input columns. Each result is materialized as Parquet in the shared checkpoint directory, so losing an
executor requires recomputing at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import configure_arrow_batch_size, read_table
from tallyhouse.llm.language_id import filter_identified_documents, train_language_model
from tallyhouse.llm.mixing import DEFAULT_MIX, mix_documents
from tallyhouse.llm.packing import IDS_CHECKSUM, assemble_sequences, pack_documents
from tallyhouse.llm.secret_examples import generate_synthetic_findings
from tallyhouse.llm.secret_scan import redact_secrets, train_secret_model
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot confidently identify."""
    configure_arrow_batch_size(spark)
    return filter_identified_documents(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance at most 4)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker without dropping any documents."""
    configure_arrow_batch_size(spark)
    return _recompute_n_chars(
        redact_secrets(
            docs, train_secret_model(generate_synthetic_findings(spark)), "source"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its word budget. A document appears once per epoch in which it is selected."""
    return _recompute_n_chars(mix_documents(docs, DEFAULT_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ids, a position in a 1,024-token sequence."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, Vocabulary.load(), payload=[IDS_CHECKSUM, "ids"])


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source)).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(
        F.col("n_chars").isNotNull(),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
