"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the table directory. Its result is written as Parquet
to the shared directory and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.llm.curriculum import mix_sources
from genoloom.llm.dedup.jaccard import drop_near_duplicates
from genoloom.llm.dedup.lines import remove_repeated_chunks
from genoloom.llm.filters.toxicity import ToxicityModel
from genoloom.llm.queries import (
    BUDGET_SHARE,
    MAX_EPOCHS,
    PIECE_FILE,
    build_round_robin_schedule,
    read_table,
    read_training_labels,
)
from genoloom.llm.support.frames import materialize
from genoloom.llm.support.vocabularies import resolve_vocabulary_path
from genoloom.llm.tokens.piece_model import PieceModel
from genoloom.llm.tokens.pieces import encode_pieces
from genoloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Spark part file names contain the task's partition index and a per-task file counter.
_PART_NAME = r"^part-(\d+)-.*-c(\d+)\."


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    The prediction depends only on the full text, regardless of length, so duplicate rows get the same result. A score
    of exactly 0.5 counts as toxic. Null and empty texts are kept, as are all documents if there are no training labels.
    Extra columns are dropped, and empty input returns an empty result.
    """
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    scored = model.score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter("predicted = 0 OR coalesce(text, '') = ''").select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that appear in an earlier document, and recompute n_chars for modified texts.

    Documents that lose all their lines are dropped. Texts that were already null or empty are kept, and long texts are
    not truncated. Documents are ordered by doc_id, nulls last, and duplicate rows are left to the next stage. Extra
    columns are dropped, and empty input returns an empty result.
    """
    cleaned = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS)).filter(
        "removed_lines = 0 OR text != ''"
    )
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id (nulls last) in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null texts and texts without words are kept without clustering, and long texts are
    compared in full. Extra columns are dropped, and empty input returns an empty result.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order.

    A null source is weighted like any other. Null texts and texts without words contribute nothing and are dropped,
    and long texts are never truncated. Duplicate rows count separately, and ties in the order are broken
    deterministically. Extra columns are dropped, and empty input returns an empty result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    mixed = mix_sources(
        docs,
        build_round_robin_schedule(docs),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
    )
    return mixed.select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece `ids`: null for null text, and an empty array for empty text.

    Encoding reorders the rows, so `mix_part` and `mix_row` record the training order. `mix_part` is null for rows not
    read from Spark's Parquet part files. Long texts are encoded in full and duplicate rows are all kept. Extra columns
    are dropped, and empty input returns an empty result.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        task_idx, file_idx = (
            F.regexp_extract(metadata["file_name"], _PART_NAME, group).try_cast(
                "bigint"
            )
            for group in (1, 2)
        )
        indexed = docs.withColumns(
            {"mix_part": task_idx * 2**32 + file_idx, "mix_row": metadata["row_index"]}
        )
    except AnalysisException:
        indexed = docs.withColumns(
            {
                "mix_part": F.lit(None).cast("bigint"),
                "mix_row": F.monotonically_increasing_id(),
            }
        )
    model = PieceModel.load(resolve_vocabulary_path(PIECE_FILE))
    encoded = encode_pieces(
        indexed.select(*DOCUMENT_COLUMNS, "mix_part", "mix_row"), model
    )
    return encoded.withColumn("n_tokens", F.array_size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded mix")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
