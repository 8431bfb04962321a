"""Tests for the text query CLI."""

from __future__ import annotations

import json

from graphsync.llm.__main__ import main
from graphsync.llm.chat import audit_conversations
from tests.llm.samples import collect_row_counts


def test_writes_query_output_and_prints_report(spark, marketplace, tmp_path, capsys):
    assert (
        main(["formatted_conversations", marketplace, "--output", str(tmp_path)]) == 0
    )
    report = json.loads(capsys.readouterr().out)
    output_df = spark.read.parquet(f"{report['folder']}/formatted_conversations")
    assert report["counts"] == {"formatted_conversations": {"rows": output_df.count()}}
    turns = spark.read.parquet(f"{marketplace}/conversations.parquet")
    assert collect_row_counts(
        audit_conversations(output_df), "conv_id", "n_turns"
    ) == collect_row_counts(turns.groupBy("conv_id").count())


def test_missing_table_exits_with_error(spark, tmp_path, capsys):
    assert main(["page_texts", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert "pages.parquet" in capsys.readouterr().err
