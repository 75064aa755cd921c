"""Small synthetic corpora and helpers for the tests."""

import random
import re

import duckdb
import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Covers null, blank and very short texts, and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    " padded  words\n\n",
    "no break and\x1cnul\x00 ÉCOLE école 漢字 🙂🙂",
    "a a a a a a a",
    "same\nsame\n same\n\n\nsame\r\n",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "place row _row block key size count n words lines deleted copies score scores common rare "
    "signature content component_id kept weight target token rank bucket first_id n_tokens n_lines"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=80, per_line=20):
    tokens = generate_words(seed, count)
    lines = (tokens[start : start + per_line] for start in range(0, count, per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_document_table(texts, sources=("web",)):
    rows = [
        dict(
            doc_id=i,
            text=text,
            source=sources[i % len(sources)],
            n_chars=text and len(text) or 0,
        )
        for i, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def documents(spark, texts, sources=("web",)):
    """Create a DataFrame with one document per text, using its index as `doc_id`."""
    return spark.createDataFrame(make_document_table(texts, sources))


def add_duplicates_and_conflicting_columns(df, id_col="doc_id"):
    """Add an exact duplicate and a null-ID copy of each row, plus conflicting column names."""
    null_id_df = df.withColumn(id_col, df[id_col] + None)
    conflicting_exprs = (f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return df.union(df).union(null_id_df).selectExpr("*", *conflicting_exprs)


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by `id_col`, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(statement, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return sorted(connection.sql(statement).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
