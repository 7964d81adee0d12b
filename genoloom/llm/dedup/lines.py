"""Corpus-wide deduplication of repeated line sequences using content-defined chunking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.llm.support.frames import let, row_key, materialize, with_summary
from genoloom.plans.joins import lookup_join


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking of a text at line boundaries.

    Each line boundary is scored by a rolling hash of the `window` lines ending with the line after it. The text is
    cut wherever the score is lower than all others within `reach`. Cut points therefore follow the content when lines
    are inserted elsewhere, and a chunk has more than `reach` lines, about `2 * reach + 1` on average. Each text is
    chunked `passes` times with independent hashes.
    """

    window: int = 2
    reach: int = 1
    passes: int = 2

    def __post_init__(self) -> None:
        if min(self.window, self.reach, self.passes) < 1:
            raise ValueError("window, reach and passes must be at least 1.")

    def spans(self, line_hashes: Column) -> Column:
        """Return the distinct chunk spans from all passes. Requires more than `reach` line hashes.

        A span is packed into one integer, its 1-based start line times 2^32 plus its length, because Spark's set
        functions take linear time on numbers but quadratic time on structs.
        """

        def spans_for_seed(seed: Column) -> Column:
            scores = let(
                F.transform(line_hashes, lambda line_hash: F.xxhash64(line_hash, seed)),
                self._ratings,
            )
            return let(let(scores, self._cuts), _cuts_to_spans)

        return F.array_distinct(
            F.flatten(
                F.transform(F.sequence(F.lit(1), F.lit(self.passes)), spans_for_seed)
            )
        )

    def _ratings(self, line_hashes: Column) -> Column:
        """Score each line boundary with the cyclic polynomial hash of its window."""

        def update_hash(acc: Column, line_hash: Column) -> Column:
            return (
                F.shiftleft(acc, 1)
                .bitwiseOR(F.shiftrightunsigned(acc, 63))
                .bitwiseXOR(line_hash)
            )

        def hash_window(end: Column) -> Column:
            length = F.least(end, F.lit(self.window))
            return F.aggregate(
                F.slice(line_hashes, end - length + 1, length),
                F.lit(0).cast("bigint"),
                update_hash,
            )

        return F.transform(F.sequence(F.lit(2), F.size(line_hashes)), hash_window)

    def _cuts(self, scores: Column) -> Column:
        """Return the cut points as line offsets, including the start and end of the text."""
        n_lines = F.size(scores) + 1

        def is_cut(offset: Column) -> Column:
            neighbours = F.concat(
                F.slice(scores, offset - self.reach, self.reach),
                F.slice(scores, offset + 1, self.reach),
            )
            is_interior = (offset > self.reach) & (offset < n_lines - self.reach)
            return F.when(
                is_interior, F.element_at(scores, offset) < F.array_min(neighbours)
            ).otherwise(offset % n_lines == 0)

        return F.filter(F.sequence(F.lit(0), n_lines), is_cut)


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove sequences of two or more lines that occurred earlier in the corpus, counting them in `removed_lines`.

    Duplicate chunks are removed first and counted in `chunk_lines`. A repeated sequence need not align with chunk
    boundaries, so the remaining text is then compared in pairs of consecutive lines. This catches short sequences
    and the edges of long ones, counted in `pair_lines`. A single repeated line is kept.

    Occurrences are ordered by doc_id (nulls last), then by position in the text, so the first occurrence of every
    line is kept. Hashes only identify candidates; a chunk is removed only if it is byte-identical to an earlier one,
    ignoring trailing line breaks. Empty lines are treated as part of the preceding line.

    All rows are returned. Null, empty and single-line texts are unchanged, and a text that loses every line becomes
    empty. Texts are chunked in full regardless of length. Rows with the same id and text count as one document and
    get the same result; other rows that share an id are ordered by a hash of the text. Other columns pass through,
    and empty input produces empty output.
    """
    texts = docs.select(row_key().alias("key"), "text")
    line_hashes = F.transform(
        _split_lines("text"), lambda line: F.xxhash64(_strip_trailing_newlines(line))
    )
    hashed = materialize(
        texts.select("key", line_hashes.alias("hashes")), "line-hashes"
    )
    n_lines = F.size("hashes")
    chunks = hashed.filter(n_lines > chunking.reach).withColumn(
        "spans", chunking.spans(F.col("hashes"))
    )
    chunks = _find_duplicate_spans(texts, chunks).withColumnRenamed("spans", "chunks")

    covered_pairs = F.flatten(
        F.transform(
            "chunks", lambda span: _pairs(_span_start(span), _span_length(span))
        )
    )
    remaining_pairs = F.array_except(
        _pairs(F.lit(1), n_lines), F.coalesce(covered_pairs, F.array())
    )
    pairs = lookup_join(hashed.filter(n_lines > 1), chunks, ["key"], "left").withColumn(
        "spans", remaining_pairs
    )
    pairs = _find_duplicate_spans(texts, pairs).withColumnRenamed("spans", "pairs")

    count_columns = ["removed_lines", "chunk_lines", "pair_lines"]
    rows = docs.drop(*count_columns).select(
        F.struct("*").alias("row"), row_key().alias("key")
    )
    rows = lookup_join(
        rows,
        materialize(chunks.join(pairs, "key", "full"), "line-removals"),
        ["key"],
        "left",
    )
    rows = rows.withColumn("in_chunks", _spans_to_line_numbers("chunks"))
    rows = rows.withColumn(
        "gone", F.array_union("in_chunks", _spans_to_line_numbers("pairs"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(1), F.size(lines)), "gone")
        return F.array_join(
            F.transform(
                line_numbers, lambda line_number: F.element_at(lines, line_number)
            ),
            "\n",
        )

    text = F.when(F.size("gone") == 0, F.col("row.text")).otherwise(
        let(_split_lines("row.text"), join_remaining_lines)
    )
    counts = F.size("gone"), F.size("in_chunks"), F.size("gone") - F.size("in_chunks")
    return (
        rows.select(F.col("row").withField("text", text), *counts)
        .toDF("row", *count_columns)
        .select("row.*", *count_columns)
    )


def _find_duplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each document's candidate `spans` that are byte-identical to an earlier candidate.

    Fingerprints of the line `hashes` are counted first, so text is shuffled only for spans whose fingerprint repeats.
    """

    def with_fingerprint(span: Column) -> Column:
        return F.struct(
            span.alias("span"),
            F.xxhash64(_slice_by_span(F.col("hashes"), span)).alias("fingerprint"),
        )

    spans = materialize(
        candidates.select("key", F.inline(F.transform("spans", with_fingerprint))),
        "line-spans",
    )
    repeated = with_summary(
        spans, "fingerprint", "key", F.count("*").alias("n"), having="n > 1"
    )
    hash_matches = materialize(
        repeated.groupBy("key").agg(F.collect_set("span").alias("spans")),
        "line-suspects",
    )
    duplicate_spans = F.coalesce(F.array_except("spans", "firsts"), "spans")
    duplicates = hash_matches.join(
        _find_first_occurrences(texts, hash_matches), "key", "left"
    ).select("key", duplicate_spans.alias("spans"))
    return materialize(duplicates.filter(F.size("spans") > 0), "line-copies")


def _find_first_occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return, as `firsts`, each document's spans that are the earliest among all byte-identical candidates."""

    def extract_chunks(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = let(
                F.array_join(_slice_by_span(lines, span), "\n"),
                _strip_trailing_newlines,
            )
            return F.struct(span.alias("span"), content.cast("binary").alias("content"))

        return F.transform("spans", with_content)

    chunks = lookup_join(texts, candidates, ["key"]).select(
        "key", F.inline(let(_split_lines("text"), extract_chunks))
    )
    first_occurrences = (
        chunks.groupBy("content")
        .agg(F.min(F.struct("key", "span")).alias("place"))
        .select("place.*")
    )
    return first_occurrences.groupBy("key").agg(F.collect_list("span").alias("firsts"))


def _split_lines(text: str) -> Column:
    """Split a text column into lines. Joining them with line feeds restores the original text."""
    return F.split(text, r"\n(?=[^\r\n])")


def _strip_trailing_newlines(text: Column) -> Column:
    # Trimming decodes the whole string, so skip it when there is nothing to trim.
    return F.when(
        text.endswith("\n") | text.endswith("\r"), F.rtrim(text, F.lit("\r\n"))
    ).otherwise(text)


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _span_length(span: Column) -> Column:
    return (span % 2**32).cast("int")


def _slice_by_span(values: Column, span: Column) -> Column:
    return F.slice(values, _span_start(span), _span_length(span))


def _pairs(first: Column, n_lines: Column) -> Column:
    return F.transform(
        F.sequence(first, first + n_lines - 2),
        lambda line_number: line_number * 2**32 + 2,
    )


def _spans_to_line_numbers(spans_column: str) -> Column:
    line_numbers = F.transform(
        spans_column,
        lambda span: F.sequence(
            _span_start(span), _span_start(span) + _span_length(span) - 1
        ),
    )
    return F.coalesce(F.array_distinct(F.flatten(line_numbers)), F.array())


def _cuts_to_spans(cuts: Column) -> Column:
    def encode_span(index: Column) -> Column:
        return (cuts[index - 1] + 1) * 2**32 + cuts[index] - cuts[index - 1]

    return F.transform(F.sequence(F.lit(1), F.size(cuts) - 1), encode_span)
