"""The corpus operators as jobs. Each reads one Parquet table and writes to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import license_scan, mixing, queries, suffix_dedup
from forecourt.llm.block_max import BlockMaxSearch
from forecourt.llm.language_model import LanguageModel, Training
from forecourt.llm.line_dedup import character_resemblance, drop_duplicate_lines
from forecourt.llm.near_dedup import drop_near_duplicates, word_resemblance
from forecourt.llm.packing import IslandPacker, assemble_sequences
from forecourt.llm.projection_forest import ForestIndex, ProjectionForest
from forecourt.llm.quality import QualityModel
from forecourt.llm.tokenizing import tokenize_into_chunks
from forecourt.llm.vectors import ShardedIndex
from forecourt.session import build_session
from forecourt.sources.storage import Folder, working_tables

Options = argparse.Namespace
Job = Callable[[DataFrame, Options], None]


def remove_repeats(docs: DataFrame, options: Options) -> None:
    """Cut out the passages that an earlier document holds."""
    suffix_dedup.remove_repeats(docs, options.bytes).write.parquet(options.output)


def dedup_lines(docs: DataFrame, options: Options) -> None:
    """Keep one of each group of similar lines, and drop the documents that this empties."""
    resemblance = character_resemblance(options.characters, options.percent)
    drop_duplicate_lines(docs, resemblance).write.parquet(options.output)


def dedup_documents(docs: DataFrame, options: Options) -> None:
    """Keep one of each group of near-duplicate documents."""
    resemblance = word_resemblance(options.words, options.percent)
    drop_near_duplicates(docs, resemblance).write.parquet(options.output)


def scan_licenses(docs: DataFrame, options: Options) -> None:
    """List the licenses that each document holds, and where."""
    license_scan.scan_licenses(docs, min_coverage=options.coverage).write.parquet(
        options.output
    )


def fit_quality(docs: DataFrame, options: Options) -> None:
    """Fit a quality classifier to labelled documents."""
    labels = docs.sparkSession.read.parquet(options.labels)
    marks = labels.select("doc_id", labels[options.label_column].alias("label"))
    model = QualityModel.fit(docs, marks, options.metadata, options.max_examples)
    model.save(docs.sparkSession, options.output)


def filter_quality(docs: DataFrame, options: Options) -> None:
    """Keep the documents that a fitted quality classifier accepts."""
    model = QualityModel.load(docs.sparkSession, options.model, options.metadata)
    model.keep_good(docs, options.threshold).write.parquet(options.output)


def fit_language_model(docs: DataFrame, options: Options) -> None:
    """Train a language model on all documents."""
    LanguageModel.fit(docs, Training(steps=options.steps)).save(options.output)


def score_texts(docs: DataFrame, options: Options) -> None:
    """Give each document its log probability under a trained language model."""
    LanguageModel.load(docs.sparkSession, options.model).score(docs).write.parquet(
        options.output
    )


def mix_sources(docs: DataFrame, options: Options) -> None:
    """Leave out or repeat documents so that the sources' words follow the given weights."""
    weights = docs.sparkSession.createDataFrame(
        options.weight, "source string, weight double"
    )
    sizes = mixing.measure_documents(docs)
    plan = mixing.plan_mix(
        sizes, weights, options.share, options.max_copies, options.seed
    )
    mixing.apply_mix(docs, plan).write.parquet(options.output)


def pack_sequences(docs: DataFrame, options: Options) -> None:
    """Tokenize the documents and pack them into training sequences."""
    pieces = tokenize_into_chunks(
        docs, options.tokenizer, options.tokens, options.end_id, options.id_bytes
    )
    assemble_sequences(IslandPacker(options.tokens).pack(pieces)).write.parquet(
        options.output
    )


def index_vectors(vectors: DataFrame, options: Options) -> None:
    """Index vectors for an approximate search or, quantised, for an exact one."""
    search = BlockMaxSearch() if options.exact else ProjectionForest(options.k)
    search.index(vectors).save(options.output)


def search_vectors(asked: DataFrame, options: Options) -> None:
    """Find each input vector's largest inner products in an index of the same kind."""
    spark = asked.sparkSession
    if options.exact:
        search = BlockMaxSearch(options.k)
        index = ShardedIndex.load(spark, options.index)
    else:
        search = ProjectionForest(options.k)
        index = ForestIndex.load(spark, options.index)
    search.search(index, asked).write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets `job`."""
    parser = argparse.ArgumentParser(prog="forecourt.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    paths, similar, metadata, fitted, nearest = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    paths.add_argument("--input", required=True, help="documents or vectors as Parquet")
    paths.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    similar.add_argument(
        "--percent", type=int, default=80, help="least Jaccard similarity"
    )
    metadata.add_argument("--metadata", nargs="*", default=[], metavar="COLUMN")
    fitted.add_argument("--model", required=True, help="the output of the fit")
    nearest.add_argument(
        "--k", type=int, default=ProjectionForest.k, help="neighbours per query"
    )
    nearest.add_argument(
        "--exact", action="store_true", help="block-max instead of a forest"
    )

    def add(job: Job, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        about = job.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=[paths, *shared]
        )
        command.set_defaults(job=job)
        return command

    add(remove_repeats).add_argument(
        "--bytes", type=int, default=50, help="shortest passage"
    )
    add(dedup_lines, similar).add_argument(
        "--characters", type=int, default=6, help="per shingle"
    )
    add(dedup_documents, similar).add_argument(
        "--words", type=int, default=5, help="per shingle"
    )
    add(scan_licenses).add_argument(
        "--coverage", type=float, default=0.8, help="of a template"
    )
    command = add(fit_quality, metadata)
    command.add_argument(
        "--labels", required=True, help="Parquet with doc_id and a label"
    )
    command.add_argument(
        "--label-column", default="quality", help="1 is good and 0 is bad"
    )
    command.add_argument("--max-examples", type=int, default=10_000)
    command = add(filter_quality, fitted, metadata)
    command.add_argument("--threshold", type=float, default=queries.QUALITY_THRESHOLD)
    add(fit_language_model).add_argument("--steps", type=int, default=Training.steps)
    add(score_texts, fitted)
    command = add(mix_sources)
    command.add_argument(
        "--weight",
        type=_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    command.add_argument(
        "--share", type=float, default=1.0, help="words out per word in"
    )
    command.add_argument("--max-copies", type=int, default=2)
    command.add_argument("--seed", type=int, default=0)
    command = add(pack_sequences)
    command.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="follows each document"
    )
    command.add_argument("--tokens", type=int, default=queries.SEQUENCE_TOKENS)
    command.add_argument("--id-bytes", type=int, choices=(2, 4), default=4)
    add(index_vectors, nearest)
    add(search_vectors, nearest).add_argument("--index", required=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name, in the active session if there is one."""
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"forecourt-{options.command}"
    )
    if Folder(spark, options.output).exists():
        raise SystemExit(f"{options.output} exists already; name a new folder.")
    with working_tables():
        options.job(spark.read.parquet(options.input), options)


def _weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected SOURCE=WEIGHT")
    return source, float(weight)
