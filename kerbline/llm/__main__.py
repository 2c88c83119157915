"""Run one text processing job on a directory of tables and write the result as Parquet."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from kerbline.llm import queries
from kerbline.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.main_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.quality_rules,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.sentence_piece_ids,
    queries.packed_pieces,
    queries.training_sequences,
    queries.chat_tree_nodes,
)


def main(argv: Sequence[str]) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="kerbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--data-dir", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--save-to",
            required=True,
            metavar="FOLDER",
            help="a folder that does not exist yet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.save_to)


if __name__ == "__main__":
    main(sys.argv[1:])
