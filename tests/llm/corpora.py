"""Small test corpora. All texts are synthetic, including the corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termlens.sources.local import local_table

Document = tuple[int | None, str | None]

# Input column names that collide with the operators' own columns or contain special characters.
CLASHING_COLUMNS = (
    *(
        "key",
        "others",
        "row",
        "kept",
        "digest",
        "shard",
        "size",
        "spans",
        "score",
        "n_words",
    ),
    *("start", "length", "component", "new_text", "_id", "a.b", "odd ` name"),
)


def random_text(
    n_words: int, seed: int | str, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return sorted documents with nulls, empty and very long texts, and duplicate rows and ids."""
    shared_passage = random_text(120, "shared")
    return sort_documents(
        [
            (-(2**63), f"{random_text(20, 1)}\n{shared_passage}"),
            (-1, None),
            (0, ""),
            (1, " \t\r\n\x0b\x0c "),
            (2, "one"),
            (3, "ONE"),
            (4, random_text(90, "repeated row")),
            (4, random_text(90, "repeated row")),
            (5, random_text(40, "one id")),
            (5, f"{shared_passage}\t{random_text(40, 'two texts')}"),
            (
                6,
                f"{random_text(30_000, 'long')}  {shared_passage} \n{random_text(5, 'end')} ",
            ),
            (7, "a" * 20_000),
            (8, "la " * 3000),
            (
                9,
                "É é ΣΑΣ İ é 日本語 😀 no\xa0break\x1cfile\x00nul <|endoftext|> it's 1,5",
            ),
            (
                10,
                "é É ΣΑΣ İ é 日本語 😀 no\xa0break\x1cfile\x00nul <|endoftext|> it's 1,5",
            ),
            (2**63 - 1, replace_random_words(shared_passage, 1, 0)),
            (None, shared_passage),
            (None, None),
            (None, None),
        ]
    )


def sort_documents(documents: Iterable[Document]) -> list[Document]:
    """Sort documents by id (nulls last), then by text."""
    return sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of the documents in reverse order, with `CLASHING_COLUMNS` appended."""
    df = local_table(spark, list(documents)[::-1], "doc_id BIGINT, text STRING")
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])
