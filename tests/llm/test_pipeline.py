import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendlens.llm import queries
from spendlens.storage.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import data_dir, read_rows

EXPECTED_COLUMNS = {
    queries.packed_pieces: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.embedding_duplicates: "vec_id n_links component_id kept",
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.resampled_documents: "doc_id n_ngrams log_weight gumbel_key kept",
    queries.text_duplicates: "doc_id n_shingles component_id kept",
    queries.document_licenses: "doc_id license terms dice passage licenses",
    corpus_pipeline.run: "doc_id piece start length ids_crc32 sequence_id offset",
}


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result = query(spark, str(tmp_path))
    assert (
        " ".join(result.columns).startswith(EXPECTED_COLUMNS[query])
        and result.collect() == []
    )


def test_each_stage_filters_out_expected_documents(spark):
    folder = data_dir("sf0.01")
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_rows(folder, "labels")
    }
    text_by_label = {
        labels.get(row["doc_id"]): row["text"]
        for row in read_rows(folder, "documents")
        if row["lang"] == "en" and row["n_chars"] > 2000
    }
    injected_texts = [
        text_by_label[1, 0],
        text_by_label[1, 1],
        text_by_label[0, 0],
        text_by_label[1, 0] + " and more",
    ]
    injected_docs = documents(
        spark, [*enumerate(injected_texts, -4), *edge_case_rows()]
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet").union(injected_docs)
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, folder))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert [ids & {-4, -3, -2, -1} for ids in ids_by_stage] == [
        {-4, -2, -1},
        {-4, -1},
        {-4},
        {-4},
    ]
    assert ids_by_stage[1] >= {
        doc_id for doc_id, label in labels.items() if label == (1, 0)
    }
    assert ids_by_stage[3] == ids_by_stage[2]


def test_run_leaves_only_final_result_in_scratch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "spendlens.storage.scratch.scratch_root", lambda spark: str(tmp_path)
    )
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 120 < packed.select("doc_id").distinct().count() < 180
    assert len(list(tmp_path.glob("*/*"))) == 1
