"""Tests for the predefined queries on the sample tables."""

import hashlib
import zlib

import pytest

from tallyport.llm import queries
from tallyport.llm.__main__ import main
from tallyport.sources.tables import read_table

# Leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,"
    "ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.license_families: "doc_id:bigint,license:string,probability:double",
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.secret_findings: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.language_mixtures: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
}


def share(df, condition):
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_all_input_ids(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    source_df = read_table(
        spark, sample_dir, "pages" if "url" in result_df.columns else "documents"
    )
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert {row[0] for row in result_df.collect()} == {
        row[0] for row in source_df.collect()
    }


@pytest.mark.parametrize(
    "query",
    [queries.license_families, queries.secret_findings, queries.quality_verdicts],
)
def test_query_plan_has_no_python_udf_or_hash_shuffle(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in scores_df.collect()
    )
    assert share(labelled_df, "predicted = toxic") > 0.95


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_mixtures(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert share(labelled_df, "lang_pred = lang") > 0.98


def test_adaptive_thresholds_agree_with_quality_labels(spark, sample_dir):
    predictions_df = queries.quality_verdicts(spark, sample_dir).filter(
        "not base_failed"
    )
    labelled_df = predictions_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert share(labelled_df, "kept = (quality = 1)") > 0.98


def test_secret_digest_and_counts_match_high_confidence_spans(spark, sample_dir):
    for row in queries.secret_findings(spark, sample_dir).collect():
        high_confidence_spans = [
            s for s in row.spans.split(",") if s.startswith(("assign", "access", "hex"))
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(high_confidence_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(high_confidence_spans)


def test_cli_runs_query_and_writes_output(spark, sample_dir, tmp_path):
    main(["shuffled_shards", "--data", sample_dir, "--output", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("shard").distinct().count()
        == 16
    )
