"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Synthetic tokenizer edge cases: unusual whitespace, punctuation, special tokens and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "  two  spaces ,\n\n then\tmore  ",
    "it's they'll 'd 12,345.67 \r\n;\r",
    "no break   wide　 　space   x\u0085 y \x1c z\x00",
    "naïve Straße 日本語のテキスト 🙂👩‍👩‍👧 \U00020bb7",
    "before\n <|endoftext|> after<|endoftext|> <s> </s> <0x41>",
    "x" + " " * 47 + "y" + " " * 15 + "z" + "=" * 37,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "key row draw size bucket origin salt spans gone ids part start score predicted position carried_0".split()


def generate_text(n_words, seed):
    """Generate a text of `n_words` random words, each with one to three syllables."""
    rng = random.Random(seed)
    syllables = "an ber co da en fi gor hu in jo ka le mi no or pe ra sa ti ve".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    """Add columns likely to cause name collisions, each with its own name as a literal value."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def assert_columns_preserved(result_df, *overwritten):
    """Assert that the columns from `with_conflicting_columns` appear once and are unchanged, except `overwritten`."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    names = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in overwritten
    ]
    assert {tuple(row[name] for name in names) for row in result_df.collect()} == {
        tuple(names)
    }


def classes(ids, is_linked):
    """Return each row's degree and the minimum ID in its connected component, comparing all pairs of row indices."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                len(neighbours[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return result


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the documents, embeddings and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql).arrow())
