"""CLI that reads a Parquet table and writes to a new directory: `python -m ledgerloom.llm COMMAND INPUT OUTPUT`."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.llm import recipe
from ledgerloom.llm.dedup.embeddings import group_similar_embeddings
from ledgerloom.llm.dedup.lines import drop_template_lines, find_recurring_templates
from ledgerloom.llm.dedup.simhash import drop_near_duplicates
from ledgerloom.llm.dedup.substrings import drop_repeated_substrings
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.pii.detector import Detector, redact_pii
from ledgerloom.llm.quality.fertility import drop_low_quality
from ledgerloom.llm.sharding import assign_shards, write_shards
from ledgerloom.llm.tokens.packing import assemble_sequences, pack_documents
from ledgerloom.llm.tokens.store import write_token_store
from ledgerloom.plans.scratch import discarding_saved
from ledgerloom.session import build_session
from ledgerloom.storage import Folder


class Commands:
    """CLI subcommands, one per method. Docstrings are used as help text; returned DataFrames are written as Parquet."""

    def __init__(self, rows: DataFrame, options: argparse.Namespace):
        self.rows = rows
        self.options = options

    def quality(self) -> DataFrame:
        """Keep the documents that pass the quality rules."""
        return drop_low_quality(
            self.rows, recipe.quality_vocabularies(self.options.vocabularies)
        )

    def lines(self) -> DataFrame:
        """Drop boilerplate lines that match recurring templates."""
        return drop_template_lines(self.rows)

    def templates(self) -> DataFrame:
        """List the recurring line templates, for review."""
        return find_recurring_templates(self.rows)

    def near_duplicates(self) -> DataFrame:
        """Keep the first document of each group of near duplicates."""
        return drop_near_duplicates(self.rows)

    def substrings(self) -> DataFrame:
        """Remove paragraphs and passages duplicated from an earlier document."""
        return drop_repeated_substrings(self.rows)

    def embeddings(self) -> DataFrame:
        """Group near-duplicate vectors, and mark the first of each group."""
        return group_similar_embeddings(self.rows)

    def redact(self) -> DataFrame:
        """Replace PII with placeholder tags."""
        if self.options.labelled is None:
            return redact_pii(self.rows, recipe.train_synthetic_detector(self.rows))
        labelled = self.rows.sparkSession.read.parquet(self.options.labelled)
        return redact_pii(self.rows, Detector.fit(labelled))

    def mix(self) -> DataFrame:
        """Upsample and downsample documents to match the target source weights."""
        weights = dict(self.options.weight) or recipe.MIX_POLICY.weights
        return mix_sources(
            self.rows,
            replace(recipe.MIX_POLICY, weights=weights, budget=self.options.budget),
        )

    def shard(self) -> None:
        """Shuffle the documents into shards with equal row counts."""
        write_shards(
            assign_shards(self.rows, self.options.shards, self.options.seed),
            self.options.output,
        )

    def pack(self) -> DataFrame:
        """Pack the documents' token ids into training sequences."""
        encoding = recipe.packing_encoding(self.options.vocabularies)
        return assemble_sequences(
            pack_documents(self.rows, encoding, self.options.capacity)
        )

    def store(self) -> None:
        """Write the documents' token ids as a store with keyed access."""
        write_token_store(
            self.rows,
            recipe.store_encoding(self.options.vocabularies),
            self.options.output,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--vocabularies",
        metavar="FOLDER",
        help="folder of tokenizer files; by default TOKENIZER_DIR",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            command = commands[name] = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            command.description = method.__doc__
            command.add_argument("input", help="Parquet table")
            command.add_argument("output", help="folder that does not exist yet")
            command.set_defaults(method=method)
    commands["redact"].add_argument(
        "--labelled", help="Parquet table of texts with their true spans, to learn from"
    )
    commands["mix"].add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    commands["mix"].add_argument(
        "--budget",
        type=float,
        default=recipe.MIX_POLICY.budget,
        help="multiple of the corpus",
    )
    commands["shard"].add_argument("--shards", type=int, default=recipe.NUM_SHARDS)
    commands["shard"].add_argument(
        "--seed", type=int, default=0, help="another seed gives another order"
    )
    commands["pack"].add_argument(
        "--capacity",
        type=int,
        default=recipe.SEQUENCE_TOKENS,
        help="tokens per sequence",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = build_session("ledgerloom-corpus")
    recipe.tune_for_text(spark)
    if Folder(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    with discarding_saved():
        result = options.method(Commands(spark.read.parquet(options.input), options))
        if result is not None:
            result.write.parquet(options.output)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)
