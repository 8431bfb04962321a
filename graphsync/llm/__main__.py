"""Run a ready-made text query over a dataset folder. Prints the folder that it wrote and its counts as JSON."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from graphsync.llm import queries
from graphsync.session import build_session
from graphsync.sources.runs import Run

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.license_findings,
        queries.language_model_scores,
        queries.benchmark_overlap,
        queries.formatted_conversations,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.sampled_segmentations,
        queries.quality_verdicts,
        queries.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="graphsync.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("dataset", help="dataset folder")
    parser.add_argument(
        "--output", required=True, help="a new folder is made under this one"
    )
    args = parser.parse_args(argv)
    run = Run(build_session(), args.output)
    try:
        run.write(args.name, QUERIES[args.name](run.spark, args.dataset))
    except AnalysisException as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    print(json.dumps({"folder": run.folder, "counts": run.report()}, indent=2))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
