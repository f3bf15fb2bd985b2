"""Test helpers for small document tables. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "x",
    "Größe ÜBER 漢字 😀 İK",
    "a\x00b\x1cc\u00a0d\u2003 e",
    "<|endoftext|>",
)

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "doc_hash",
        "row",
        "node",
        "key",
        "cell",
        "words",
        "start",
        "size",
        "bytes",
        "copy",
        "term",
        "label",
    ),
    *(
        "score",
        "Predicted",
        "n_words",
        "labels",
        "contaminated",
        "token_ids",
        "n_tokens",
        "shard",
        "kept_text",
    ),
    *(
        "fingerprint",
        "component_id",
        "code",
        "host",
        "verdict",
        "part",
        "participant",
        "a.b",
        "_",
    ),
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlé", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_component_ids(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            for member in merged:
                components[member] = merged
    return [min(ids[member] for member in component) for component in components]


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return sorted(connection.execute(sql).fetchall())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
