"""Run a predefined corpus query against a directory of tables and write the full result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from civitally.llm.queries import QUERIES
from civitally.session import build_session
from civitally.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="civitally.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
