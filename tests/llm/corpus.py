"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from logloom.session import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row first count score label marks result hash item page text_hash fingerprint copies "
    "token_ids n_tokens vector prefix rank statistics window a.b"
).split()

EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n "),
    (-4, "12 ?! 34"),
    (-5, "Ünï ЖЖ 東京 😀\x00\u00a0\u2028x"),
    (-6, "a repeated row"),
    (-6, "a repeated row"),
    (-6, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
]


def random_words(seed, length):
    """Generate random words. Different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(length)
    ]


def text(*word_lists):
    """Join lists of words into one space-separated string."""
    return " ".join(word for words in word_lists for word in words)


def replace_words(words, *indices):
    """Return a copy of `words` with placeholders at the given indices."""
    return [
        f"edit{index}" if index in indices else word for index, word in enumerate(words)
    ]


def with_clashing_columns(df):
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def make_documents(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def components(nodes, are_linked):
    """Find connected components by brute-force pairwise comparison."""
    groups = []
    for node in nodes:
        adjacent = [
            group for group in groups if any(are_linked(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            sum(adjacent, [node])
        ]
    return groups
