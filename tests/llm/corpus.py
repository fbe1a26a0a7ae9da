"""Small test inputs for the corpus operators. All texts and vectors are synthetic."""

import os
import random
import string
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from binwright.plans.staging import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "12 + 34 = 46",
    "It's Bob's; we'LL see, they're 'quoted'.\n\n\nNext  line,\r\nand   more ",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}. ΟΔΟΣ İstanbul STRAẞE",
    "a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE}  c\x85\n\nd\x1c  e\x00f",
    "日本語のテキスト、 한국어 🙂👍🏽 text",
    "one<|endoftext|> two <|startoftext|><|endoftext|<|endoftext|>, ~ ~~ ~",
    "x" * 3000 + " " * 700 + "." * 900 + "ab" * 1500,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "lines",
        "line",
        "dropped",
        "hash",
        "id",
        "node",
        "group",
        "fingerprint",
        "component",
    ),
    *(
        "class_id",
        "n_links",
        "n_lines",
        "score",
        "lang_pred",
        "found",
        "ids",
        "length",
        "offset",
        "start",
        "size",
    ),
    *(
        "shard",
        "slot",
        "block",
        "uri",
        "split",
        "_metadata",
        "vector",
        "payload",
        "sha1",
        "count",
        "a.b",
    ),
)


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(file))


def tokenizer_path(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def reference_encode(file: str, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return shuffled typical, edge-case and very long documents, with a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(0, 20_000),
                *(make_random_text(seed, 7 * seed) for seed in range(1, 40)),
            ]
        )
    )
    rows += [rows[20], (21, make_random_text(99, 30)), (None, make_random_text(98, 30))]
    random.Random(0).shuffle(rows)
    return rows


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return documents(spark, rows, "vec_id long, embedding array<double>")


def reference_connected_components(
    adjacency: np.ndarray, ids: list[int]
) -> list[tuple[int, int, int]]:
    """Return each node's ID, degree and the smallest ID in its component, given a dense adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels, previous_labels = np.array(ids), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return sorted(
        zip(ids, adjacency.sum(axis=1).tolist(), labels.tolist(), strict=True)
    )
