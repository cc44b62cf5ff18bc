"""End-to-end tests for the corpus pipeline. The injected access key is fake."""

import pytest

import corpus_pipeline
from blotter.llm.credentials import find_secrets
from blotter.session import create_local_dataframe
from blotter.sources.tables import read_table
from blotter.storage import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.test_near_duplicates import compute_expected_duplicate_groups
from tests.llm.test_packing import assert_best_fit_packing, tokenize_and_chunk
from tests.llm.test_quality import fails

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    trusted_docs = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    clean_texts = {
        doc_id: text
        for doc_id, text in collect_rows(trusted_docs.select("doc_id", "text"))
        if not fails(text)
    }
    first, second, *_ = (text for text in clean_texts.values() if len(text) > 2_000)
    injected_texts = [
        first,
        f"{first} one more",
        f"{first[:900]} {FAKE_ACCESS_KEY} {second[:900]}",
        None,
        "",
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(injected_texts, 5_000)
    ]
    docs = docs.union(create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA))

    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduped, redacted = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs[1:4]
    )

    assert clean_texts.keys() | {5_000, 5_001, 5_002} <= filtered.keys() and not any(
        map(fails, filtered.values())
    )
    assert deduped.keys() == {
        doc_id
        for doc_id, *_, is_kept in compute_expected_duplicate_groups(
            list(filtered.items())
        )
        if is_kept
    }
    assert not deduped.keys() & {5_000, 5_001}

    ids_with_secrets = {
        doc_id
        for (doc_id,) in collect_rows(
            find_secrets(stage_dfs[2]).filter("size(spans) > 0").select("doc_id")
        )
    }
    assert {
        doc_id for doc_id in deduped if redacted[doc_id] != deduped[doc_id]
    } == ids_with_secrets
    assert redacted[5_002] == injected_texts[2].replace(FAKE_ACCESS_KEY, "[ACCESS]")
    assert stage_dfs[3].filter("n_chars is distinct from length(text)").isEmpty()

    chunks = stage_dfs[4].select("doc_id", "start", "length", "doc_tokens", "ids")
    assert_same_rows(chunks, tokenize_and_chunk(redacted.items(), 2048))
    assert_best_fit_packing(
        collect_rows(stage_dfs[4].select("sequence_id", "offset", "length")), 2048
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_run_handles_empty_labels_duplicate_rows_and_conflicting_columns(
    spark, tmp_path, copies
):
    text = " ".join(f"word{index}" for index in range(60))
    rows = [
        (1, text, None, None, None, "x", "x"),
        (None, None, None, None, None, None, None),
    ] * copies
    docs = create_local_dataframe(
        spark, rows, f"{DOCUMENTS_SCHEMA}, kept string, spans string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_dataframe(
        spark, [], "doc_id long, quality int, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_rows(packed.select("doc_id", "start", "sequence_id", "offset")) == [
        (1, 0, 0, 0)
    ] * min(copies, 1)
