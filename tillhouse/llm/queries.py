"""Run each operator with its production settings on a directory of corpus tables stored as ``<name>.parquet``.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``; ``pages`` has
``page_id`` and ``url``; ``benchmark`` has ``item_id`` and ``text``. Where a model is trained, a fixed fraction of the
documents is held out and flagged, so that the output can be used to evaluate the model on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import cluster_by_jaccard
from tillhouse.llm.language_id import fit_language_id_model, identify_languages
from tillhouse.llm.lm_scoring import fit_language_model, score_documents
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tillhouse.llm.quality_rules import (
    QualityRules,
    fit_quality_trees,
    evaluate_quality,
)
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.token_counts import UnigramVocabulary, count_tokens
from tillhouse.llm.token_ids import resolve_vocabulary_path
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    apply_url_list,
    filter_urls,
    mine_url_rules,
)
from tillhouse.sources.files import Location
from tillhouse.sources.tables import get_table_path

SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

MIN_QUALITY_SCORE = 0.3

URL_LIST = (
    UrlListEntry(ALLOW, "org"),
    UrlListEntry(BLOCK, "example.org", "/es/"),
    UrlListEntry(BLOCK, "example.org", "/en/1"),
    UrlListEntry(ALLOW, "com", "/fr/"),
    UrlListEntry(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: Location, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )


def document_languages(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Identify each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_id_model(docs.where(~held_out))), held_out
    )


def quality_verdicts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic checks and the boosted-tree filter."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality(
        docs,
        QualityRules(
            fit_quality_trees(docs, read_corpus_table(spark, data_dir, "labels"))
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    tokenizer_file = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir),
        tokenizer_file,
        SEQUENCE_TOKENS,
        with_ids=False,
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Classify each page's URL. URLs matched by the allow/block list provide the labels for rule mining."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_LIST, mine_url_rules(apply_url_list(pages, URL_LIST)))


def benchmark_contamination(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    summary_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *summary_cols, "longest_match", "match_start"
    )


def language_model_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    return _with_held_out_flag(scores, held_out)


def quality_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's probability of high quality, from a model trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(5, 0)
    scores = score_quality(
        docs,
        fit_quality_classifier(
            docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    return _with_held_out_flag(
        scores.withColumn("predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")),
        held_out,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary)


def repeated_passages(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    summary_cols = aliased_columns(
        n_removed="n_bytes - octet_length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_bytes", *summary_cols
    )
