"""Build the cohort from the command line: `python -m wardlink INPUT OUTPUT`."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from wardlink.errors import ConfigurationError, MissingInputError
from wardlink.plans.build import build_cohort, open_sources, select_sources
from wardlink.plans.folder import MODES
from wardlink.plans.single_stage import run_stage
from wardlink.plans.stages import STAGES
from wardlink.session import build_session
from wardlink.sources.delivery import read_class_folder
from wardlink.sources.schemas import CORE_TABLES, MODALITIES, NOTE_FILES
from wardlink.sources.standard_classes import standard_classes


def main(argv: Sequence[str] | None = None) -> int:
    """Run the build, print each stage's counts and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="wardlink", description="Build a multimodal heart-disease cohort."
    )
    parser.add_argument("input", help="folder of Parquet tables, or of a CSV delivery")
    parser.add_argument("output", help="folder for the published tables")
    parser.add_argument(
        "--mode",
        type=str.lower,
        choices=MODES,
        default="full",
        help="debug is a small trial",
    )
    stages = {stage.name: stage for stage in STAGES}
    run_group = parser.add_mutually_exclusive_group()
    run_group.add_argument(
        "--resume", action="store_true", help="keep the stages an earlier run finished"
    )
    run_group.add_argument(
        "--stage",
        choices=stages,
        help="run only this stage, on what earlier ones left in OUTPUT",
    )
    parser.add_argument(
        "--labels",
        metavar="FILE",
        help="label details file for --stage cohort to start from",
    )
    parser.add_argument("--stop-after", choices=stages, default=STAGES[-1].name)
    parser.add_argument(
        "--modalities", nargs="+", choices=MODALITIES, default=MODALITIES
    )
    parser.add_argument("--note-files", nargs="+", choices=NOTE_FILES)
    classes_group = parser.add_mutually_exclusive_group()
    classes_group.add_argument(
        "--classes",
        metavar="DIR",
        help="folder with the *coarse*.csv and *fine*.csv class lists",
    )
    classes_group.add_argument(
        "--standard-classes", action="store_true", help="use the built-in class lists"
    )
    args = parser.parse_args(argv)
    if args.labels and args.stage != "cohort":
        parser.error("--labels needs --stage cohort")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlink").setLevel(logging.INFO)
    spark = build_session()
    try:
        classes = standard_classes(spark) if args.standard_classes else None
        if args.classes:
            classes = read_class_folder(spark, args.classes)
        all_sources = open_sources(
            spark, args.input, classes, required=() if args.stage else CORE_TABLES
        )
        sources = select_sources(all_sources, args.modalities, args.note_files)
        if args.stage:
            build = run_stage(
                sources,
                args.output,
                stages[args.stage],
                args.mode,
                label_file=args.labels,
            )
        else:
            build = build_cohort(
                sources,
                args.output,
                args.mode,
                resume=args.resume,
                stop_after=args.stop_after,
            )
    except (ConfigurationError, MissingInputError) as error:
        print(f"wardlink: {error}", file=sys.stderr)
        return 1
    print(json.dumps(build.counts, indent=2))
    return 0


if __name__ == "__main__":
    sys.exit(main())
