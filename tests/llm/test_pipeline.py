"""Test that each pipeline stage filters as expected and clean documents are packed."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reviewpulse.llm.queries import read_documents
from reviewpulse.llm.staging import stage
from tests.llm.support import (
    find_similar_pairs,
    make_documents_df,
    edge_case_rows,
    reference_connected_components,
)
from tests.support import rows


def ids_of(docs) -> set[int]:
    return {doc_id for (doc_id,) in rows(docs, "doc_id")}


def collect_stage_results(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_stages_on_sample_data(spark, sample_dir, sample_texts, library_ids):
    results = collect_stage_results(
        spark, read_documents(spark, sample_dir), sample_dir
    )
    all_ids, non_toxic_ids, high_quality_ids, deduplicated_ids, packed_ids = map(
        ids_of, results
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    toxic_ids = set(labels.doc_id[labels.toxic == 1])
    low_quality_ids = set(labels.doc_id[labels.quality == 0])
    clean_ids = set(labels.doc_id) - toxic_ids - low_quality_ids
    assert all_ids > non_toxic_ids > high_quality_ids > deduplicated_ids == packed_ids
    assert len(toxic_ids & non_toxic_ids) < 0.15 * len(toxic_ids) and len(
        low_quality_ids & high_quality_ids
    ) < 0.05 * len(low_quality_ids)
    assert len(clean_ids & high_quality_ids) > 0.99 * len(clean_ids)
    edges = find_similar_pairs(
        {doc_id: sample_texts[doc_id] for doc_id in high_quality_ids}
    )
    assert deduplicated_ids == set(
        reference_connected_components(high_quality_ids, edges).values()
    )
    n_tokens = sum(
        len(library_ids(sample_texts[doc_id])) + 1 for doc_id in deduplicated_ids
    )
    assert sum(len(ids) for (ids,) in rows(results[-1], "ids")) == n_tokens
    assert rows(corpus_pipeline.run(spark, sample_dir)) == rows(results[-1])


@pytest.mark.parametrize("records", [[], edge_case_rows()], ids=["no rows", "odd rows"])
def test_every_stage_handles_edge_cases(spark, sample_dir, records):
    docs = make_documents_df(spark, records)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, run_stage in filters:
        filtered_df = run_stage(spark, docs, sample_dir)
        assert filtered_df.dtypes == docs.dtypes and set(rows(filtered_df)) <= set(
            rows(docs)
        )
    assert ids_of(pack(spark, docs, sample_dir)) == ids_of(docs)
