"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All but the last return the retained documents with the same
schema. Null and empty texts pass every filter and produce a single token, duplicate rows are
removed, extra columns pass through unchanged, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from tallyport.llm.__main__ import main
from tallyport.llm.decontamination import drop_contaminated
from tallyport.llm.frames import temp_column_name, use_small_arrow_batches, workspace
from tallyport.llm.jaccard import drop_near_duplicates
from tallyport.llm.packing import tokenize_and_split, pack, word_tokenizer_file
from tallyport.llm.secrets import mask_secrets
from tallyport.llm.toxicity import drop_toxic, fit_toxicity
from tallyport.sources.scratch import materialize
from tallyport.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    use_small_arrow_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    use_small_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping documents, and update ``n_chars`` if the length changes."""
    if "n_chars" not in docs.columns:
        return mask_secrets(docs)
    old_length_col = temp_column_name()
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    masked = mask_secrets(docs.withColumn(old_length_col, length))
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(old_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence id and offset."""
    use_small_arrow_batches(spark)
    packed = pack(tokenize_and_split(docs, word_tokenizer_file(), by_word=True))
    chunk_cols = "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    return packed.select(*chunk_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main(job=run)
