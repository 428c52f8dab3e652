"""End-to-end corpus pipeline tests. The injected documents and email address are synthetic."""

import pandas as pd
import pytest

import corpus_pipeline
from staylens.sources.tables import load, create_small_table
from staylens.storage import stage
from tests.llm.corpus import documents, edge_case_rows
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SPAM, COPY, LEAK, PRIVATE, CLEAN = range(9_001, 9_006)


@pytest.fixture(scope="module")
def outputs(spark, small_data):
    """Return each stage's output for the small dataset plus one injected test case per stage and edge-case rows."""
    labelled_pdf = pd.read_parquet(f"{small_data}/documents.parquet").merge(
        pd.read_parquet(f"{small_data}/labels.parquet")
    )
    high_quality_texts = labelled_pdf[
        (labelled_pdf.quality == 1)
        & (labelled_pdf.n_chars > 1_000)
        & ~labelled_pdf.text.str.contains("[0-9]")
    ].text.tolist()
    unique_texts = [
        " ".join(reversed(text.split(" "))) for text in high_quality_texts[1:4]
    ]
    benchmark_text = pd.read_parquet(f"{small_data}/benchmark.parquet").text[0]
    injected_docs = {
        SPAM: "BUY!! NOW!! $$$ " * 90,
        COPY: high_quality_texts[0],
        LEAK: f"{unique_texts[0]} {benchmark_text}",
        PRIVATE: f"{unique_texts[1]} jo@example.com",
        CLEAN: unique_texts[2],
    }
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_docs.items(), *edge_case_rows(9_100)]
    ]
    results = {
        "given": documents(
            spark,
            collect_tuples(load(spark, small_data, "documents")) + extra_rows,
            SCHEMA,
        )
    }
    for name, transform in corpus_pipeline.STAGES:
        results[name] = stage(transform(spark, [*results.values()][-1], small_data))
    return {name: df.toPandas() for name, df in results.items()}


def test_each_filter_drops_only_its_injected_case(outputs):
    remaining_ids = {SPAM, COPY, LEAK, PRIVATE, CLEAN}
    for name, dropped_id in (
        ("quality", SPAM),
        ("near_duplicates", COPY),
        ("decontamination", LEAK),
    ):
        remaining_ids.remove(dropped_id)
        assert set(outputs[name].doc_id) & {dropped_id, *remaining_ids} == remaining_ids
    assert len(outputs["decontamination"]) > 0.65 * len(outputs["given"])


def test_redaction_changes_only_personal_data(outputs):
    before, after = (
        outputs[name].set_index("doc_id") for name in ("decontamination", "pii")
    )
    assert len(before) == len(after) and after.text[CLEAN] == before.text[CLEAN]
    assert after.text[PRIVATE] == before.text[PRIVATE].replace(
        "jo@example.com", "[EMAIL]"
    )
    assert after.n_chars[PRIVATE] == len(after.text[PRIVATE])


def test_stages_preserve_columns_and_mix_meets_word_budget(outputs):
    *upstream_pdfs, mix_pdf = outputs.values()
    assert all(
        [*pdf.columns, "epoch"] == list(mix_pdf.columns) for pdf in upstream_pdfs
    )
    input_word_count, mix_word_count = (
        pdf.text.str.split().str.len().sum() for pdf in (outputs["pii"], mix_pdf)
    )
    assert mix_word_count == pytest.approx(1.5 * input_word_count, rel=0.15)
    assert set(mix_pdf.text) <= set(outputs["pii"].text) and set(mix_pdf.epoch) == {
        1,
        2,
    }


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id bigint, quality int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        create_small_table(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
