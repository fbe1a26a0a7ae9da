"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's full output. Results are materialized as Parquet in the cluster's shared
directory, so losing an executor recomputes at most part of one stage. Every stage accepts nulls, empty texts,
duplicate rows, extra columns and empty tables, and handles them as documented by its operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.jobs.folders import input_path, read_input_table
from binwright.llm import jaccard, language, line_dedup, packing
from binwright.llm.queries import BYTE_TOKENIZER, END_ID
from binwright.plans.staging import (
    frees_its_tables,
    release_staged,
    stage,
    staging_scope,
)
from binwright.session import build_session, configure_shuffle_partitions
from binwright.sources.filesystem import escape_glob, total_bytes

# A text split evenly between two known languages still scores above this threshold.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language. If none are labeled, drop only those with no letters."""
    model = language.train_network(docs)
    if not model.languages:
        return docs.filter(language.has_letter("text"))
    predictions_df = language.identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars``. No documents are dropped."""
    cleaned_df = line_dedup.drop_common_lines(
        docs.select(F.struct("*").alias("document"), "doc_id", "text")
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(document["n_chars"]),
        )
    return cleaned_df.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and packed position; ``packing.assemble_sequences`` concatenates them."""
    settings = packing.PackingSettings()
    chunks_df = packing.chunk_documents(
        docs, BYTE_TOKENIZER, END_ID, settings.longest_piece
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")), settings)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


@frees_its_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's tables are released once the next is written."""
    docs = read_input_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with staging_scope(spark) as retained_dfs:
            retained_dfs.append(stage(apply_stage(spark, docs, sf_dir)))
        release_staged(docs)
        (docs,) = retained_dfs
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args, spark = parser.parse_args(), build_session()
    configure_shuffle_partitions(
        spark, total_bytes(spark, escape_glob(input_path(args.data_dir, "documents")))
    )
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
