"""Run one corpus plan and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedweir.llm.plans import PLANS
from feedweir.session import create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the plan named on the command line, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser("python -m feedweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="plan")
    for name, plan in PLANS.items():
        subparser = subparsers.add_parser(name, help=plan.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "corpus", help="the folder of the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    PLANS[args.plan](spark or create_session(args.plan), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
