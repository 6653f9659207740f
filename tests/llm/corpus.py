"""Small synthetic corpora that cover edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables used to generate synthetic text for each language.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly wh".split(),
    "de": "sch ung keit ver ge ein ach tz pf ü ö ie ber lich".split(),
    "es": "ción os as ñ ll ado que ra mi bo ó ez ga rr".split(),
    "ru": "ст но ен то на ов ни ра во ко".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row block address size kept found document spans rank start words n_words node component key "
    "carried bucket rest digit taken target assign hex break _range _part a.b"
).split()

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.string())}
)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randint(0, len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words) or text


def generate_edge_case_documents(seed: int = 1) -> list[tuple]:
    """Generate exact and near duplicates, shared passages, and null, blank, repetitive and long texts."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = []
    for _ in range(70):
        lang = rng.choice(list(SYLLABLES))
        text = generate_text(rng, rng.choice([1, 3, 5, 19, 20, 21, 60, 150]), lang)
        texts.append((text, lang))
        texts += [
            (apply_random_edits(rng, text, rng.randint(0, 4)), lang)
        ] * rng.choice([0, 0, 1, 2])
    texts += [
        (f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 30 - n)}", "en")
        for n in range(0, 30, 3)
    ]
    edge_cases = [
        None,
        None,
        "",
        " ",
        "\t\n\x0b\x0c\r",
        "12 34 ?!",
        "a\x00b c\xa0d e",
        "😀 é " * 40,
    ]
    edge_cases += [
        "x" * 5000,
        "ab " * 700,
        passage.upper(),
        f"  {passage.replace(' ', chr(10))} ",
    ]
    edge_cases += [generate_text(rng, 30_000) + f" {passage}" * 3]
    texts += [(text, None) for text in edge_cases]
    ids = rng.sample(range(-20, 1000), len(texts))
    sources = ["web"] * 4 + ["books", "Books", "é", "", None]
    return [(doc_id, *doc, rng.choice(sources)) for doc_id, doc in zip(ids, texts)]


def add_edge_case_ids(docs: list[tuple]) -> list[tuple]:
    """Add duplicate rows, null IDs and a row that reuses an existing ID with different text."""
    rng = random.Random(0)
    long_docs = [doc for doc in docs if 300 < len(doc[1] or "") < 2000]
    null_id_docs = [
        (None, *long_docs[2][1:]),
        (None, generate_text(rng, 40), "en", "web"),
        (None,) * 4,
    ]
    return [
        *docs,
        long_docs[0],
        long_docs[0],
        (long_docs[1][0], generate_text(rng, 40), "en", "web"),
        *null_id_docs,
    ]


def frame(
    spark: SparkSession, docs: list[tuple], with_conflicts: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame, by default with extra columns whose names may conflict."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, doc)) for doc in docs], SCHEMA)
    df = spark.createDataFrame(table).repartition(3)
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES if with_conflicts),
    )


def assert_same_rows(actual_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual = Counter(repr(tuple(row)) for row in actual_df.collect())
    expected = Counter(repr(tuple(row)) for row in expected_rows)
    extra, missing = (
        [row[:200] for row in rows][:3]
        for rows in (actual - expected, expected - actual)
    )
    assert not extra and not missing, f"unexpected {extra}, missing {missing}"
