"""Command-line interface: one subcommand per job, plus `query` for the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genoloom.datasets import SCHEMAS
from genoloom.jobs import (
    chain,
    filtering,
    importing,
    inbox,
    loading,
    merging,
    scoring,
    training,
)
from genoloom.jobs.features import FeatureSettings
from genoloom.operators.filtering import VARIANTS_PER_CHROMOSOME
from genoloom.operators.forest.splitting import ForestSettings
from genoloom.operators.scoring import MIN_CALLS, GenotypeEncoding
from genoloom.queries.catalog import all_queries
from genoloom.session import build_session
from genoloom.sources.call_files import read_call_folder
from genoloom.sources.panel_tsv import read_panel_tsv
from genoloom.sources.pvalue_csv import PValueColumns
from genoloom.sources.storage import replacing, split_path
from genoloom.sources.tables import Tables
from genoloom.streaming.folders import score_arriving_files

Options = argparse.Namespace

_PATHS = {
    "matrix": "wide genotype CSV",
    "matrices": "path of the wide genotype CSV files, with {} for the chromosome",
    "pvalues": "p-value CSV; where there is one per chromosome, with {} for it",
    "panel": "TSV with the columns sample and pop",
    "calls": "folder of .vcf and .vcf.gz files",
    "model": "folder of a saved model",
    "output": "where to write",
}


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _parse_column_ref(text: str) -> str | int:
    return int(text) if text.removeprefix("-").isdecimal() else text


def _build_pvalue_columns(options: Options) -> PValueColumns:
    return PValueColumns(options.id_column, options.p_column)


def _build_training_settings(options: Options) -> training.TrainingSettings:
    features = FeatureSettings(
        options.variants,
        options.chunk_size,
        options.components,
        options.test_share,
        options.split_first,
        options.seed,
    )
    forest = ForestSettings(
        options.trees,
        options.max_depth,
        options.min_split,
        options.min_leaf,
        options.seed,
        options.max_train_rows,
    )
    return training.TrainingSettings(features, forest, options.call_within)


def _build_scoring_settings(options: Options) -> scoring.ScoringSettings:
    encoding = GenotypeEncoding[options.coding.upper()]
    return scoring.ScoringSettings(
        options.min_calls, encoding, options.fill_with_modes, options.name_by_substring
    )


def _read_populations(spark: SparkSession, options: Options) -> DataFrame | None:
    return options.names and spark.read.csv(
        options.names, SCHEMAS["populations"], header=True, escape='"'
    )


def _run_filter(spark: SparkSession, options: Options) -> None:
    """Filter one matrix CSV to the variants with the lowest p-values."""
    inputs = (options.matrix, options.pvalues, options.top)
    columns = _build_pvalue_columns(options)
    filtering.filter_file(
        spark, *inputs, options.output, columns, single_file=options.single_file
    )


def _run_combine(spark: SparkSession, options: Options) -> None:
    """Select each autosome's variants with the lowest p-values and combine them into one matrix CSV."""
    inputs = (options.matrices, options.pvalues, options.top)
    columns = _build_pvalue_columns(options)
    filtering.filter_and_combine_files(
        spark, *inputs, options.output, columns, single_file=options.single_file
    )


def _run_train(spark: SparkSession, options: Options) -> None:
    """Train, evaluate and save a classifier from a matrix CSV and a panel TSV."""
    settings = _build_training_settings(options)
    training.train_from_files(
        spark,
        options.matrix,
        options.panel,
        options.output,
        settings,
        options.overwrite,
    )


def _run_score(spark: SparkSession, options: Options) -> None:
    """Score a folder of call files against a saved model."""
    populations = _read_populations(spark, options)
    settings = _build_scoring_settings(options)
    scoring.score_files(
        spark, options.calls, options.model, options.output, populations, settings
    )


def _run_watch(spark: SparkSession, options: Options) -> None:
    """Score each new call file in a folder once, using the model that is current when the file arrives."""
    scorer = scoring.LatestScorer(
        spark,
        options.model,
        _read_populations(spark, options),
        _build_scoring_settings(options),
    )
    score_arriving_files(spark, options.calls, scorer, options.output).start(
        options.every
    ).awaitTermination()


def _run_drain(spark: SparkSession, options: Options) -> None:
    """Score the new call files in an inbox, and print the URI of every file that is now safe to delete."""
    populations = _read_populations(spark, options)
    settings = _build_scoring_settings(options)
    result = inbox.drain_inbox(
        spark, options.calls, options.model, options.output, populations, settings
    )
    for (uri,) in result.handled.toLocalIterator():
        print(uri)


def _run_chain(spark: SparkSession, options: Options) -> None:
    """Filter, train and score in one run."""
    inputs = options.matrices, options.pvalues, _build_pvalue_columns(options)
    chain.filter_train_and_score(
        *filtering.read_filter_inputs(spark, *inputs, call_within=options.call_within),
        read_panel_tsv(spark, options.panel),
        *read_call_folder(spark, options.calls),
        options.output,
        options.top,
        _build_training_settings(options),
        _build_scoring_settings(options),
        options.overwrite,
    )


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge a folder of call files into per-chromosome matrix CSV files, overwriting existing ones."""
    merging.merge_call_files(spark, options.calls, options.output, options.min_share)


def _run_load_matrix(spark: SparkSession, options: Options) -> None:
    """Load per-chromosome matrix CSV files into a long-format Parquet table."""
    loading.load_matrix(spark, options.matrices, options.output, options.call_within)


def _run_load_pvalues(spark: SparkSession, options: Options) -> None:
    """Load per-chromosome p-value CSV files into a typed Parquet table."""
    loading.load_pvalues(
        spark, options.pvalues, options.output, _build_pvalue_columns(options)
    )


def _run_load_calls(spark: SparkSession, options: Options) -> None:
    """Load a folder of call files into a Parquet table of records."""
    loading.load_records(spark, options.calls, options.output)


def _run_import(spark: SparkSession, options: Options) -> None:
    """Import source files into a folder of tables for the built-in queries."""
    tables = Tables(spark, options.output)
    if options.matrices:
        importing.import_matrix(tables, options.matrices, options.call_within)
    if options.pvalues:
        importing.import_pvalues(
            tables, options.pvalues, _build_pvalue_columns(options)
        )
    if options.panel:
        importing.import_panel(tables, options.panel)
    if options.calls:
        importing.import_calls(tables, options.calls)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    query = all_queries()[options.name]
    writes_files = "output" in inspect.signature(query).parameters
    result = query(
        spark, options.tables, **({"output": options.output} if writes_files else {})
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _add_pvalue_options(parser: argparse.ArgumentParser) -> None:
    for flag, default in (
        ("--id-column", PValueColumns.snp_id),
        ("--p-column", PValueColumns.p_value),
    ):
        parser.add_argument(
            flag,
            type=_parse_column_ref,
            default=default,
            help="name or 0-based position",
        )


def _add_filter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--top",
        type=_parse_positive_int,
        default=VARIANTS_PER_CHROMOSOME,
        help="variants per chromosome",
    )
    _add_pvalue_options(parser)


def _add_single_file_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file instead of a folder of parts",
    )


def _add_call_tolerance_option(parser: argparse.ArgumentParser) -> None:
    help_text = "round an estimated dosage this close to a whole number, and take any other as missing; 0.5 rounds all"
    parser.add_argument("--call-within", type=float, help=help_text)


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    int_options = [
        ("--variants", FeatureSettings.n_variants, "variants kept by chi-square"),
        ("--chunk-size", FeatureSettings.chunk_size, "variants per chunk"),
        (
            "--components",
            FeatureSettings.n_components,
            "principal components per chunk",
        ),
        ("--trees", ForestSettings.n_trees, "trees in the forest"),
        ("--max-depth", ForestSettings.max_depth, "levels below a tree's root"),
        (
            "--min-split",
            ForestSettings.min_samples_split,
            "samples needed to split a node",
        ),
        ("--min-leaf", ForestSettings.min_samples_leaf, "samples needed in a leaf"),
        (
            "--max-train-rows",
            ForestSettings.max_train_rows,
            "about the most samples that the forest is fitted on",
        ),
    ]
    for flag, default, help_text in int_options:
        parser.add_argument(
            flag, type=_parse_positive_int, default=default, help=help_text
        )
    parser.add_argument(
        "--test-share",
        type=float,
        default=FeatureSettings.test_share,
        help="share held out",
    )
    parser.add_argument(
        "--split-first",
        action="store_true",
        help="fill and select from train samples only",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=FeatureSettings.seed,
        help="for the split and the forest",
    )


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-calls",
        type=int,
        default=MIN_CALLS,
        help="matching lines that a file needs",
    )
    parser.add_argument(
        "--coding",
        choices=[encoding.name.lower() for encoding in GenotypeEncoding],
        default="strict",
        help="strict codes an unreadable genotype as -1 and readable_only as a gap; unphased also reads 0|1 as 0/1",
    )
    parser.add_argument(
        "--fill-with-modes",
        action="store_true",
        help="fill gaps as in training instead of with 0",
    )
    parser.add_argument(
        "--name-by-substring",
        action="store_true",
        help="name calls by the first containing id",
    )


def _add_merge_option(parser: argparse.ArgumentParser) -> None:
    help_text = "share of all persons that must carry a variant"
    parser.add_argument(
        "--min-share", type=float, default=merging.MIN_CARRIER_SHARE, help=help_text
    )


def _add_population_names_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--names", help="CSV of population codes and display names, with a header"
    )


def _add_import_options(parser: argparse.ArgumentParser) -> None:
    for path in ("matrices", "pvalues", "panel", "calls"):
        parser.add_argument(f"--{path}", help=_PATHS[path])


# Maps each command to its handler, input paths and option groups. Every command also takes an output path last.
_JOBS = {
    "merge": (_run_merge, ["calls"], [_add_merge_option]),
    "filter": (
        _run_filter,
        ["matrix", "pvalues"],
        [_add_filter_options, _add_single_file_option],
    ),
    "combine": (
        _run_combine,
        ["matrices", "pvalues"],
        [_add_filter_options, _add_single_file_option],
    ),
    "train": (
        _run_train,
        ["matrix", "panel"],
        [_add_call_tolerance_option, _add_training_options],
    ),
    "score": (
        _run_score,
        ["calls", "model"],
        [_add_scoring_options, _add_population_names_option],
    ),
    "watch": (
        _run_watch,
        ["calls", "model"],
        [_add_scoring_options, _add_population_names_option],
    ),
    "drain": (
        _run_drain,
        ["calls", "model"],
        [_add_scoring_options, _add_population_names_option],
    ),
    "chain": (
        _run_chain,
        ["matrices", "pvalues", "panel", "calls"],
        [
            _add_filter_options,
            _add_call_tolerance_option,
            _add_training_options,
            _add_scoring_options,
        ],
    ),
    "load-matrix": (_run_load_matrix, ["matrices"], [_add_call_tolerance_option]),
    "load-pvalues": (_run_load_pvalues, ["pvalues"], [_add_pvalue_options]),
    "load-calls": (_run_load_calls, ["calls"], []),
    "import": (
        _run_import,
        [],
        [_add_import_options, _add_pvalue_options, _add_call_tolerance_option],
    ),
}
_IMPORTED_TABLES = {
    "matrices": ["matrix_columns", "matrix_rows"],
    "pvalues": ["variant_pvalues"],
    "panel": ["sample_panel", "populations"],
    "calls": ["uploads", "vcf_lines"],
}


def _run_with_staged_outputs(spark: SparkSession, options: Options) -> None:
    """Run a command against a staging directory and, on success, replace only that command's existing outputs."""
    folder, path_suffix = options.output, ""
    match options.command:
        case "import":
            table_groups = [
                tables
                for source, tables in _IMPORTED_TABLES.items()
                if getattr(options, source)
            ]
            names = [f"{name}.parquet" for tables in table_groups for name in tables]
        case "combine":
            names = [filtering.combined_matrix_name(options.top)]
        case "score":
            names = scoring.SCORING_OUTPUTS
        case _:
            folder, name = split_path(spark, options.output)
            names, path_suffix = [name], f"/{name}"
    with replacing(spark, folder, *names) as staging_dir:
        options.run(
            spark, Options(**vars(options) | {"output": staging_dir + path_suffix})
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "genoloom", description="Filter variants, train a classifier, score call files."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    parser.set_defaults(overwrite=False)
    for name, (handler, paths, option_groups) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        job_parser.set_defaults(run=handler)
        for path in [*paths, "output"]:
            job_parser.add_argument(path, help=_PATHS[path])
        for add_options in option_groups:
            add_options(job_parser)
        if name not in ("merge", "watch", "drain"):
            job_parser.add_argument(
                "--overwrite",
                action="store_true",
                help="replace earlier outputs if this succeeds",
            )
    subparsers.choices["watch"].add_argument(
        "--every", help="keep looking this often, such as '1 minute'"
    )

    query_summaries = [
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    ]
    query_parser = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        epilog="\n".join(["queries:", *query_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="folder for the files that the query writes on its way"
    )
    query_parser.add_argument(
        "--save",
        help="store the result here as Parquet instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and log the job's report."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("genoloom").setLevel(logging.INFO)
    spark = build_session(options.master)
    # Jobs that save a model handle overwriting themselves.
    if options.overwrite and options.command not in ("train", "chain"):
        _run_with_staged_outputs(spark, options)
    else:
        options.run(spark, options)
