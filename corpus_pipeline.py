"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Each
receives the previous stage's output, and all but the last preserve the input schema. The first stage drops null and
empty texts, and the second drops duplicates, including identical rows. Rows with a null ``doc_id`` are filtered
and packed, but not deduplicated. An empty corpus produces an empty result.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    fit_quality_trees,
)
from tillhouse.llm.queries import PACKING_VOCABULARY, SEQUENCE_TOKENS, read_corpus_table
from tillhouse.llm.substring_dedup import drop_repeated_passages
from tillhouse.llm.token_ids import resolve_vocabulary_path
from tillhouse.session import build_session
from tillhouse.sources.files import Location, materialize, scratch_scope

# Pieces per packing pool. Here each piece carries up to 8 KB of token ids, so each task gets fewer of them.
CANDIDATE_VOCAB_SIZE = 10_000


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by boosted trees trained on this corpus's labels."""
    return drop_low_quality(
        docs,
        QualityRules(
            fit_quality_trees(docs, read_corpus_table(spark, sf_dir, "labels"))
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Remove duplicate passages of 50 bytes or more from all but the first document, and update ``n_chars``."""
    deduplicated_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` and sequence position."""
    pieces = tokenize_and_split(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS, pool_pieces=CANDIDATE_VOCAB_SIZE)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Location) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
