"""Command-line interface for the corpus operators. Each command reads Parquet and writes to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from epipanel.llm.byte_bpe import ByteVocabulary, encode_documents
from epipanel.llm.chat_format import format_conversations
from epipanel.llm.decontamination import MatchRules, drop_contaminated
from epipanel.llm.language_model import score_documents, train_ngram_model
from epipanel.llm.manifest import read_manifest, write_manifest
from epipanel.llm.manifest_proofs import find_missing_documents, verify_documents
from epipanel.llm.minhash import Similarity
from epipanel.llm.near_duplicates import drop_near_duplicates
from epipanel.llm.quality_rules import apply_quality_rules
from epipanel.llm.repeated_passages import remove_repeated_passages
from epipanel.llm.secret_examples import train_bootstrap_model
from epipanel.llm.secret_scan import redact_secrets
from epipanel.llm.spelling_variants import (
    VariantRules,
    group_spelling_variants,
    extract_word_occurrences,
)
from epipanel.llm.token_files import JsonTokenizer, write_token_files
from epipanel.llm.toxicity import score_toxicity, train_toxicity_model
from epipanel.llm.url_filter import UrlPolicy, drop_blocked_pages
from epipanel.session import build_session


def score(docs: DataFrame, training: str, order: int = 2) -> DataFrame:
    """Score documents with an n-gram model of the table TRAINING."""
    return score_documents(
        docs, train_ngram_model(docs.sparkSession.read.parquet(training), order)
    )


def clean(docs: DataFrame, host: str = "source") -> DataFrame:
    """Remove the lines that a host repeats, and the documents that fail the quality rules."""
    return apply_quality_rules(docs, host)


def decontaminate(
    docs: DataFrame, benchmark: str, threshold: float = MatchRules.threshold
) -> DataFrame:
    """Drop the documents that hold an item of the table BENCHMARK."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark), MatchRules(threshold)
    )


def rate_toxicity(docs: DataFrame, toxic: str, prior: float) -> DataFrame:
    """Score documents for toxicity, given a table of the ids of some toxic ones and the share that is toxic."""
    return score_toxicity(
        docs, train_toxicity_model(docs, docs.sparkSession.read.parquet(toxic), prior)
    )


def deduplicate(docs: DataFrame, threshold: float = Similarity.threshold) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, Similarity(threshold))


def cut_passages(docs: DataFrame) -> DataFrame:
    """Cut out every passage that an earlier document has too."""
    return remove_repeated_passages(docs)


def redact(docs: DataFrame, path: str = "source") -> DataFrame:
    """Replace credentials by a mark. The column PATH says where a document came from."""
    return redact_secrets(docs, train_bootstrap_model(docs), path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode documents with the byte-level BPE in the file RANKS."""
    return encode_documents(docs, ByteVocabulary.from_file(ranks))


def format_chats(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Format conversations as training text with a loss mask."""
    return format_conversations(turns, turns_per_part=turns_per_part)


def write_tokens(docs: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write documents as compressed token files, encoded by the JSON file TOKENIZER."""
    write_token_files(docs, output, JsonTokenizer.from_file(tokenizer), end_id)


def group_spellings(
    docs: DataFrame, min_count: int = VariantRules.min_count
) -> DataFrame:
    """List the words of the documents, each with the frequent spelling that it is a variant of."""
    return group_spelling_variants(
        extract_word_occurrences(docs), VariantRules(min_count=min_count)
    )


def filter_urls(
    pages: DataFrame, rules: str, unmatched: str = UrlPolicy.unmatched
) -> DataFrame:
    """Drop the pages whose URL is blocked by the table RULES of host, path and verdict."""
    return drop_blocked_pages(
        pages,
        pages.sparkSession.read.parquet(rules),
        UrlPolicy(unmatched, bare_hosts=True),
    )


def seal(docs: DataFrame, output: str) -> None:
    """Write a Merkle manifest of the documents, and print its root."""
    print(write_manifest(docs, output).root)


def verify(docs: DataFrame, manifest: str) -> DataFrame:
    """Check each document against the folder MANIFEST, and give it a proof."""
    return verify_documents(docs, read_manifest(docs.sparkSession, manifest))


def list_missing(docs: DataFrame, manifest: str) -> DataFrame:
    """List the documents of the folder MANIFEST that are missing or altered."""
    return find_missing_documents(docs, read_manifest(docs.sparkSession, manifest))


_REPORT_JOBS = (score, rate_toxicity, group_spellings, verify, list_missing)
_FILTER_JOBS = (filter_urls, clean, decontaminate, deduplicate, cut_passages, redact)
_OUTPUT_JOBS = (encode, format_chats, write_tokens, seal)
COMMANDS = {
    job.__name__.replace("_", "-"): job
    for job in (*_REPORT_JOBS, *_FILTER_JOBS, *_OUTPUT_JOBS)
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter after the input DataFrame."""
    parser = argparse.ArgumentParser(
        prog="epipanel.llm", description="Prepare text for training language models."
    )
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--input", required=True, help="a Parquet table")
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.name != "output":
                optional_kwargs = {
                    "default": param.default,
                    "help": "default %(default)s",
                }
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"), type=param.annotation, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args["command"]]
    input_df = build_session(args["master"]).read.parquet(args["input"])
    result = job(
        input_df,
        **{name: args[name] for name in list(inspect.signature(job).parameters)[1:]}
    )
    if result is not None:
        result.write.parquet(args["output"])
