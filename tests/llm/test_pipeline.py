"""The pipeline's stages on planted cases. The insults and the token are made up for the tests."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length

import corpus_pipeline
from tallyport.sources.memory import from_rows
from tallyport.sources.scratch import materialize
from tallyport.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag

TOXIC_DOC_IDS = range(100, 140)
COPY, NEAR_COPY, LEAK, SECRET = 200, 201, 202, 203


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = [
        *((n, generate_text(n, 100)) for n in range(100)),
        *(
            (n, f"{generate_text(n, 100)} sludgehead grumbleworm")
            for n in TOXIC_DOC_IDS
        ),
        (COPY, generate_text(1, 100)),
        (NEAR_COPY, f"{generate_text(2, 100)} and more"),
        (LEAK, f"{generate_text(LEAK)} {generate_text(777, 12)}"),
        (SECRET, "the token = notarealtoken here"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": add_conflicting_columns(
            docs_df, "score component_id hit_words secrets piece"
        ),
        "labels": from_rows(
            spark, [(n, n // 100) for n in range(130)], "doc_id long, toxic int"
        ),
        "benchmark": from_rows(
            spark, [(1, generate_text(777, 30))], "item_id long, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_each_stage_drops_or_redacts_expected_rows_despite_task_retries(
    spark, planted_dir
):
    docs_df, dropped_ids = read_table(spark, planted_dir, "documents").drop("a.b c"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(spark, fail_first_task_attempt(docs_df), planted_dir)
        )
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            doc_id for (doc_id,) in bag(docs_df, "doc_id") - bag(output_df, "doc_id")
        )
        docs_df = output_df
    assert dropped_ids == {
        "toxicity": list(TOXIC_DOC_IDS),
        "near_duplicates": [COPY, NEAR_COPY, 904],
        "decontamination": [LEAK],
        "secrets": [],
    }
    redacted_df = docs_df.filter(col("doc_id") == SECRET)
    assert bag(redacted_df, "text", "n_chars") == make_bag(("the [SECRET] here", 17))


def test_pipeline_packs_documents_that_pass_all_stages(spark, planted_dir):
    first_pieces_df = corpus_pipeline.run(spark, planted_dir).filter("piece = 0")
    expected_ids = [*range(100), SECRET, *(doc_id for doc_id, _ in set(EDGE_CASE_ROWS))]
    assert bag(first_pieces_df, "doc_id") == make_bag(*zip(expected_ids))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, planted_dir, name, stage):
    empty_df = materialize(read_table(spark, planted_dir, "documents").limit(0))
    assert stage(spark, empty_df, planted_dir).isEmpty()
