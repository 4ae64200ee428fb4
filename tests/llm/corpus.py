"""Synthetic documents and reference implementations shared across tests."""

from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from doorgrid.llm.tokenizing import tokenizer_path
from tests.support import make_df

LONG_TEXT = " ".join(f"word{n % 977} of{n % 13}" for n in range(40_000))
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One plain line of text, twice."),
    (4, "One plain line of text, twice."),
    (5, "One plain  line of text,\ntwice."),
    (6, "an id with two texts"),
    (6, "and this is the other of them"),
    (None, "a text without an id"),
    (None, None),
    (-7, "12345 + 678"),
    (8, "ÉTÉ İß 漢字 😀 e\u0301\u00a0\x00\x1c\x85 <|endoftext|> `tick` it's"),
    (2**62, LONG_TEXT),
]
CLASHING_NAMES = (
    *("bits", "cell", "claim", "component", "content", "count", "digest", "features"),
    *(
        "fingerprint",
        "ids",
        "kept",
        "label",
        "length",
        "license",
        "n",
        "piece",
        "score",
    ),
    *("serial", "start", "text_hash", "word"),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def run_sql_on_table(data_dir: str | Path, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
