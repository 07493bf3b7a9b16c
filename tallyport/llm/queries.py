"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, applies one operator to a whole table and returns one row per
document, page or piece. Long outputs are reduced to digests for easy comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyport.llm.decontamination import find_benchmark_overlap
from tallyport.llm.extraction import extract_articles
from tallyport.llm.frames import text_or_empty
from tallyport.llm.jaccard import cluster_near_duplicates
from tallyport.llm.languages import fit_language_model, identify_languages
from tallyport.llm.licenses import fit_license_model, scan_licenses
from tallyport.llm.packing import tokenize_and_split, pack, word_tokenizer_file
from tallyport.llm.quality import evaluate_quality
from tallyport.llm.secrets import STRONG_DETECTORS, find_secrets
from tallyport.llm.sharding import write_shards
from tallyport.llm.toxicity import fit_toxicity, score_toxicity
from tallyport.sources.scratch import make_scratch_path
from tallyport.sources.tables import read_table


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in ``fold`` by the CRC-32 of its string value. False for nulls."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's sequence and offset."""
    docs_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_and_split(docs_df, word_tokenizer_file(), by_word=True)
    return pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's declared license and the paragraphs containing the notices."""
    docs_df = read_table(spark, data_dir, "documents")
    licenses_df = scan_licenses(docs_df, fit_license_model(docs_df))
    return licenses_df.select("doc_id", "license", "probability", "families", "notices")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    articles_df = extract_articles(read_table(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash strong-detector matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    strong_kinds = [detector.name for detector in STRONG_DETECTORS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out 20% from training for evaluation."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(5, 0)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(docs_df, shingle_words=4, threshold=0.85)
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards balanced by row count and list the files' contents.

    ``size`` is the document's length in bytes plus one for a separator. ``law`` records that shards
    are balanced by rows, so ``grown_shard`` (a row's destination if a shard were added) is null.
    """
    docs_df = read_table(spark, data_dir, "documents")
    return write_shards(docs_df, make_scratch_path(spark, "shards"), shards=16).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% from training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    return identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", broken_rules
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
