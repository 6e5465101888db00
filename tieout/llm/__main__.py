"""Command-line interface for the corpus queries."""

import argparse
import inspect
from collections.abc import Sequence

from tieout.llm import queries
from tieout.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a data directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "tieout.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name in queries.__all__:
        query = getattr(queries, name)
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("save", help="new Parquet folder for the result")
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        if "output_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output-dir", required=True, help="new folder for the files"
            )

    options = vars(parser.parse_args(argv))
    query, save_path, master = map(options.pop, ("query", "save", "master"))
    query(build_session(master), **options).write.parquet(save_path)


if __name__ == "__main__":
    main()
