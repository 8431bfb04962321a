"""End-to-end tests for the corpus pipeline. The low-quality and toxic samples are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.helpers import capture_writes, write_file
from tests.llm.samples import collect_row_counts, generate_text

INPUT_SCHEMA = "doc_id bigint, text string, lang string, score string, kept string"
QUESTION = generate_text(500, 30)


def dataset(data_dir, rows) -> str:
    write_file(
        data_dir / "documents.parquet",
        INPUT_SCHEMA,
        [(*row, None, "extra", "extra") for row in rows],
    )
    write_file(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, QUESTION)] if rows else [],
    )
    write_file(data_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", [])
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, tmp_path, monkeypatch
):
    clean_rows = [(n, generate_text(n, 200)) for n in range(20)]
    dropped_by_stage = [
        [
            (20, None),
            (21, "too short"),
            (22, generate_text(22, 200).replace(" ", "### ")),
            (23, "again and " * 99),
        ],
        [(24, generate_text(24, 90) + " you stupid idoit, you worthless m0ron")],
        [
            (25, generate_text(3, 200).replace("ka", "Ka")),
            (4, generate_text(4, 200)),
            (None, generate_text(5, 200)),
        ],
        [(26, f"{generate_text(26, 100)} {QUESTION}")],
    ]
    writes = capture_writes(monkeypatch)
    encoded_df = corpus_pipeline.run(
        spark, dataset(tmp_path, sum(dropped_by_stage, clean_rows))
    )

    outputs = {name: output.table for name, _, output in writes}
    for stage_number, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        remaining_rows = sum(dropped_by_stage[stage_number:], clean_rows)
        assert sorted(collect_row_counts(outputs[name]).elements(), key=str) == sorted(
            ((*row, None, "extra", "extra") for row in remaining_rows), key=str
        )
    assert set(collect_row_counts(encoded_df, "doc_id", "round_trip")) == {
        (doc_id, True) for doc_id, _ in clean_rows
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(tmp_path, [])).isEmpty()
