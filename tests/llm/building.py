"""Builders for small test corpora. All texts are synthetic."""

import random

WORDS = [
    a + b + c
    for a in ("ka", "lo", "mü", "the", "Ri", "so")
    for b in ("n", "st", "é", "rr", "")
    for c in "aeiou"
]
# Column names the operators use internally. Extra input columns with these names must not affect the results.
COLLIDING_COLUMNS = (
    "id",
    "size",
    "offset",
    "kept",
    "hit",
    "chosen",
    "spans",
    "start",
    "lane",
    "score",
    "shard",
    "_lane",
    "a.b",
)


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def make_dataframe(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from ``rows`` with the ``COLLIDING_COLUMNS`` added."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .selectExpr("*", *(f"'x' AS `{name}`" for name in COLLIDING_COLUMNS))
    )


def documents(spark, texts):
    """Build documents from an ID-to-text dict, plus rows to be ignored: a duplicate, a null text for an existing ID and a null ID."""
    rows = list(texts.items())
    return make_dataframe(
        spark, [*rows, rows[0], (rows[1][0], None), (None, rows[0][1])]
    ).checkpoint()


def assign_ids(texts):
    """Key ``texts`` by large, non-consecutive IDs in random order."""
    ids = random.Random(0).sample(range(-500, 5_000), len(texts))
    return {
        doc_id * 1_000_003_000: text for doc_id, text in zip(ids, texts, strict=True)
    }


def index_by_id(df):
    """Collect ``df`` into a dict that maps the first column, which must be unique, to the remaining columns."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}
