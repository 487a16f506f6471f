"""Running one corpus operator on a folder of tables: python -m farelake.llm JOB TABLES OUTPUT."""

import argparse
from collections.abc import Sequence

from farelake.llm import queries
from farelake.llm.tables import stored
from farelake.session import open_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.similar_documents,
    queries.benchmark_leaks,
    queries.surrogate_texts,
    queries.token_length_profile,
    queries.source_mix,
    queries.balanced_shards,
    queries.chat_texts,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m farelake.llm", description="Run a corpus operator."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument("folder", help="the folder with the input tables")
        command.add_argument(
            "output", help="a new folder for the whole result, as Parquet"
        )
    commands.choices["token_length_profile"].add_argument(
        "--tokenizer-file", help="a vocabulary"
    )
    commands.choices["archived_pages"].add_argument(
        "--archive-path", help="a new folder for WARC"
    )

    settings = vars(parser.parse_args(argv))
    job = settings.pop("job")
    output = settings.pop("output")
    stored(job(open_session(), **settings), output)


if __name__ == "__main__":
    main()
