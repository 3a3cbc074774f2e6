"""Small synthetic test corpora, generated from random syllables or written to cover edge cases."""

import random
import re
from functools import cache

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_hash",
    "results",
    "group",
    "anchors",
    "unique",
    "cut",
    "label",
    "place",
    "a.b",
]


@cache
def _build_lexicon():
    rng = random.Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    return [
        "".join(rng.choices(syllables, k=1 + min(rank // 20, 1) + rank % 3))
        for rank in range(5000)
    ]


def prose(seed, length=80):
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _build_lexicon()[int(5000 ** rng.random()) - 1] for _ in range(length)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "One"),
    (
        904,
        "İSTANBUL Straße ΣΟΦΌΣ é ́x 漢字かな　😀👍🏽 a b\x85c\x1cd \x00 it's I'LL <|endoftext|> </s> 12345",
    ),
    (905, "  lead and trail\r\n\r\n   "),
    (906, "x" * 3000 + " " + "x" * 3000 + "y"),
    (907, prose("long", 200_000)),
    (908, "echo " * 120),
    (909, prose("repeated row")),
    (909, prose("repeated row")),
    (910, prose("repeated id")),
    (910, prose("other text")),
    (None, prose("no id")),
    (None, None),
    (-(2**63), prose("least id")),
    (2**63 - 1, prose("greatest id")),
]


def make_corpus(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, with extra columns that test for name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def collect_tuples(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_extra_columns_preserved(df):
    assert set(collect_tuples(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }
