"""Queries that run the text operators with production settings, each over a full table in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality,
toxic) for a subset of the documents, `embeddings.parquet` (vec_id, embedding, label) and `benchmark.parquet` (item_id,
text).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.llm.curriculum import mix_sources
from genoloom.llm.dedup.embeddings import link_embeddings
from genoloom.llm.dedup.jaccard import jaccard_join
from genoloom.llm.dedup.lines import remove_repeated_chunks
from genoloom.llm.filters.fitting import is_held_out
from genoloom.llm.filters.quality import QualityModel
from genoloom.llm.filters.toxicity import ToxicityModel
from genoloom.llm.retrieval.lexical import rank_documents
from genoloom.llm.retrieval.negatives import mine_hard_negatives
from genoloom.llm.search import quantize, top_k
from genoloom.llm.support.arrays import flatten_lists
from genoloom.llm.support.frames import materialize, with_small_batches
from genoloom.llm.support.vocabularies import resolve_vocabulary_path
from genoloom.llm.tokens.counting import count_tokens
from genoloom.llm.tokens.piece_model import PieceModel
from genoloom.llm.tokens.pieces import decode_pieces, encode_pieces
from genoloom.llm.tokens.store import TokenStore
from genoloom.plans.ranking import add_row_index
from genoloom.plans.staging import new_staging_path
from genoloom.sources.storage import literal_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
# Source weights at the start, middle and end of training (means 5, 2 and 1). Low-weight sources gain share later on.
WEIGHT_CYCLE = [[6.0, 5.0, 4.0], [1.5, 2.5, 1.5], [0.5, 0.75, 2.0]]
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def token_store_checksums(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's start offset, token count and CRC-32."""

    def compute_crc32(token_ids: pa.Array) -> pa.Array:
        values, lengths = flatten_lists(token_ids)
        rows = np.split(values, np.cumsum(lengths))[:-1]
        return pa.array((zlib.crc32(row.astype("<u4")) for row in rows), pa.int64())

    output = output or new_staging_path(spark, "token-store")
    spark = with_small_batches(spark)
    store = TokenStore(spark, output)
    store.write(
        read_table(spark, sf_dir, "documents"),
        resolve_vocabulary_path(BYTE_PAIR_FILE),
        EOS_TOKEN_ID,
        ["lang", "source"],
    )
    checksum = F.arrow_udf(compute_crc32, "bigint")("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether decoding reproduces the original text."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_FILE))
    digest = F.xxhash64("text")
    docs = read_table(with_small_batches(spark), sf_dir, "documents").select(
        "doc_id", "text", digest.alias("digest")
    )
    decoded_df = decode_pieces(encode_pieces(docs, model), model)
    matches_original = (digest == F.col("digest")).alias("round_trip")
    return decoded_df.select(
        "doc_id", "ids", F.array_size("ids").alias("n_tokens"), matches_original
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte count, BPE token count, and whether it exceeds a 1024-token context window."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, resolve_vocabulary_path(BYTE_PAIR_FILE), CONTEXT_TOKENS
    ).drop("text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with its reported length as the only metadata."""
    docs = read_table(spark, sf_dir, "documents")
    length_bucket = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    model = QualityModel.fit(
        docs, read_training_labels(spark, sf_dir), metadata=[length_bucket]
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th embedding, quantized in steps of 1/256."""
    quantized_df = quantize(read_table(spark, sf_dir, "embeddings"), 256)
    return top_k(
        quantized_df.filter("id % 50 = 0"), quantized_df, 5, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, as candidates for contamination checks."""
    queries_df = read_table(spark, sf_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return rank_documents(
        read_table(spark, sf_dir, "documents"), queries_df, 10
    ).withColumnRenamed("query_id", "item_id")


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th embedding, mine 10 hard negatives for each of its 5 nearest positives.

    Every 7th row is shifted to the next of the 10 labels, to simulate the label noise that the score band guards against.
    """
    noisy_label = F.when(
        F.col("vec_id") % 7 == 0, (F.col("label").cast("bigint") + 1) % 10
    ).otherwise(F.col("label"))
    embeddings_df = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding", noisy_label.alias("label")
    )
    return mine_hard_negatives(embeddings_df, F.col("vec_id") % 100 == 0)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and connected component at a cosine similarity threshold of 0.95."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and links at a Jaccard threshold of 0.75 over five-word shingles."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that appear in an earlier document, and count the lines removed from each document."""
    return remove_repeated_chunks(read_table(spark, sf_dir, "documents"))


def build_round_robin_schedule(docs: DataFrame) -> DataFrame:
    """Assign the `WEIGHT_CYCLE` schedules round-robin to the sources, sorted in code point order with nulls last."""
    sort_key = F.struct(F.col("source").isNull(), "source").alias("order")
    sources_df = (
        docs.select("source")
        .distinct()
        .select("source", sort_key)
        .repartitionByRange("order")
    )
    sources_df = add_row_index(
        materialize(sources_df.withColumn("part", F.spark_partition_id()), "sources"),
        "part",
        "order",
        "rank",
    )
    return sources_df.select(
        "source",
        F.lit(WEIGHT_CYCLE)[F.col("rank") % len(WEIGHT_CYCLE)].alias("weights"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a data mix sized at 150% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    mix_df = mix_sources(
        docs,
        build_round_robin_schedule(docs),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
        keep_unused=True,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_df.filter("epoch IS NULL OR epoch = 0").select(
        "doc_id", "size", "source_size", "target", sampled_words, "position"
    )
