"""Clean, deduplicate and tokenise a text corpus, one step at a time.

Inputs are catalog table names or paths, and documents have `doc_id` and `text` columns. Every command
writes to --out, which must not already exist. Output tables are written as Parquet.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.llm.dedup.minhash import MinHashScheme
from rulewright.llm.dedup.near_duplicates import drop_near_duplicates
from rulewright.llm.dedup.repeats import remove_repeats
from rulewright.llm.extraction.main_text import extract_main_text
from rulewright.llm.filters.decontamination import remove_contamination
from rulewright.llm.filters.quality import QualityModel, fit_quality
from rulewright.llm.filters.toxicity import ToxicityModel, fit_toxicity
from rulewright.llm.search.hamming import nearest_codes, sign_code
from rulewright.llm.tokens.byte_bpe import ByteBpe, encode_texts
from rulewright.llm.tokens.library_tokenizer import LibraryTokenizer
from rulewright.llm.tokens.sharding import interleave_shards, write_shards
from rulewright.llm.tokens.token_files import write_token_files
from rulewright.session import build_session
from rulewright.sources import files
from rulewright.sources.tables import read_table, repartition_if_needed

ARGUMENTS = {
    "--trusted": {
        "required": True,
        "help": "a table with the doc_id of documents known to be good",
    },
    "--prior": {
        "type": float,
        "help": "the share of good documents (default: estimated)",
    },
    "--labels": {"required": True, "help": "a table of doc_id and toxic, 0 or 1"},
    "--model": {"required": True, "help": "where the learned model was written"},
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "the score from which a document is good, or toxic",
    },
    "--percent": {
        "type": int,
        "default": MinHashScheme.percent,
        "help": "the similarity that links two documents",
    },
    "--min-bytes": {"type": int, "default": 100, "help": "the shortest passage to cut"},
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--window-words": {
        "type": int,
        "default": 10,
        "help": "the shortest passage to cut",
    },
    "--ranks": {"required": True, "help": "a .tiktoken file"},
    "--vocabulary": {
        "required": True,
        "help": "a .tiktoken file, or a .json file of the tokenizers library",
    },
    "--end-id": {"type": int, "help": "the id to put after every document"},
    "--shards": {"type": int, "required": True, "help": "the number of shards"},
    "--queries": {"required": True, "help": "a table of vec_id and embedding"},
    "--neighbours": {
        "type": int,
        "default": 10,
        "help": "how many rows to find for each query",
    },
}

# A command takes the input DataFrame and parsed arguments. It returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@command()
def extract_text(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract the main text of each page and drop the html column."""
    return extract_main_text(pages).drop("html")


@command("--trusted", "--prior")
def learn_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a quality model on trusted and unlabelled documents."""
    spark = docs.sparkSession
    fit_quality(docs, read_table(spark, args.trusted), prior=args.prior).save(
        spark, args.out
    )


@command("--model", "--threshold")
def drop_junk(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out low-quality documents using a quality model."""
    return QualityModel.load(docs.sparkSession, args.model).keep_good(
        docs, args.threshold
    )


@command("--labels")
def learn_toxicity(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a toxicity model and its lexicon on labelled documents."""
    fit_toxicity(docs, read_table(docs.sparkSession, args.labels)).save(
        docs.sparkSession, args.out
    )


@command("--model", "--threshold")
def drop_toxic(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out toxic documents using a toxicity model."""
    return ToxicityModel.load(docs.sparkSession, args.model).keep_harmless(
        docs, args.threshold
    )


@command("--percent")
def drop_copies(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, MinHashScheme.for_similarity(args.percent))


@command("--min-bytes")
def cut_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence of each."""
    return remove_repeats(docs, args.min_bytes)


@command("--benchmark", "--window-words")
def decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that occur in a benchmark."""
    return remove_contamination(
        docs, read_table(docs.sparkSession, args.benchmark), args.window_words
    )


@command("--ranks")
def tokenize(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add byte-level BPE token ids to every document."""
    return encode_texts(docs, ByteBpe.from_file(args.ranks))


@command("--vocabulary", "--end-id")
def write_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the token ids of all documents to compressed token files."""
    tokenizer_cls = LibraryTokenizer if args.vocabulary.endswith(".json") else ByteBpe
    write_token_files(
        docs, args.out, tokenizer_cls.from_file(args.vocabulary), end_id=args.end_id
    )


@command("--shards")
def shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write shuffled shards, stratified by the source column."""
    write_shards(interleave_shards(docs, args.shards), args.out)


@command("--queries", "--neighbours")
def search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's nearest embeddings by the Hamming distance between their sign bits."""
    code = sign_code(F.col("embedding")).alias("code")
    queries = read_table(vectors.sparkSession, args.queries)
    return nearest_codes(
        vectors.select("vec_id", code), queries.select("vec_id", code), args.neighbours
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rulewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("table", help="the table to work on")
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument("--out", required=True, help="a new path for the result")
    args = parser.parse_args(argv)

    spark = build_session()
    if files.exists(spark, args.out):
        parser.error(f"{args.out} exists already")
    if (
        result := args.handler(
            repartition_if_needed(read_table(spark, args.table)), args
        )
    ) is not None:
        result.write.parquet(args.out)
