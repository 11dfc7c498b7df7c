"""Run a corpus operator on a dataset directory and write its output."""

import argparse
from collections.abc import Sequence

from flagfall.llm import queries
from flagfall.session import build_session

# Operators that return a DataFrame, which is written as Parquet.
TABLE_OPERATORS = (
    queries.sampled_pieces,
    queries.token_counts,
    queries.packed_sequences,
    queries.training_sequences,
    queries.reply_conversations,
    queries.pseudonymised_documents,
    queries.token_record_files,
    queries.nearest_vectors,
    queries.neighbour_recall,
    queries.simhash_classes,
    queries.predicted_languages,
    queries.quality_verdicts,
)
# Operators that write their own files in a custom format.
FILE_OPERATORS = (queries.write_token_records,)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(prog="flagfall.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="operator")
    for operator in (*TABLE_OPERATORS, *FILE_OPERATORS):
        command = commands.add_parser(
            operator.__name__.replace("_", "-"), help=operator.__doc__
        )
        command.set_defaults(operator=operator)
        command.add_argument("--input", required=True, help="the dataset folder")
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    if args.operator in FILE_OPERATORS:
        args.operator(build_session(), args.input, args.output)
    else:
        args.operator(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
