"""Synthetic test documents and DataFrame helpers."""

import random

import pyarrow as pa

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo ze".split()

CLASHING_NAMES = (
    "key row words start length hit items spans pieces fingerprint component_id representative score label coded ids "
    "matches passages place partition file draw origin ends count text_hash n_tokens a.b"
).split()


def random_text(seed, num_words):
    """Generate nonsense words deterministically from ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "two WORDS"),
    (6, "Two\n\nwords "),
    (7, "ÉCOLE İstanbul ǅ ΣΟΦΟΣ straße é 😀😀 中文　字 x y\x00z\x1f!"),
    (8, "it's <|endoftext|>we'll<|startoftext|> <|endoftext|  'S x''s 1234567.5"),
    (9, random_text(9, 40_000)),
    (10, "a" * 70_000),
    (11, random_text(11, 300)),
    (11, random_text(11, 300)),
    (12, random_text(12, 300)),
    (12, random_text(13, 300)),
    (14, random_text(11, 300) + " ze"),
    (None, random_text(11, 300)),
    (None, random_text(15, 30)),
    (None, None),
    (-(2**63), random_text(16, 20)),
    (2**63 - 1, random_text(17, 20)),
]


def make_df(spark, rows, **columns):
    """Create a DataFrame from tuples. Columns default to ``doc_id`` and ``text``."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
