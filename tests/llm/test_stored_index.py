"""Tests for querying an inverted index persisted by an earlier job. All test documents are synthetic."""

from __future__ import annotations

from graphsync.llm.decontamination import find_contamination
from graphsync.llm.inverted_index import build_index, open_index
from tests.helpers import make_df
from tests.llm.samples import collect_row_counts, documents, generate_text


def test_stored_index_matches_only_indexed_documents(spark, tmp_path):
    passage = generate_text(1, 20)
    path = build_index(
        documents(spark, [(1, passage), (2, passage), (3, generate_text(3, 20))]),
        location=str(tmp_path),
    ).path
    updated_df = documents(
        spark, [(2, passage), (3, generate_text(3, 20)), (4, passage)]
    )
    benchmark_df = make_df(spark, "item_id string, text string", [("a", passage)])
    result_df = find_contamination(
        updated_df, benchmark_df, index=open_index(updated_df, path)
    )
    assert collect_row_counts(result_df, "doc_id", "n_hit", "items") == {
        (2, 20, ("a",)): 1,
        (3, 0, ()): 1,
        (4, 0, ()): 1,
    }
