"""Small synthetic corpora for the tests."""

import random
from collections import Counter

DOC_SCHEMA = "doc_id BIGINT, text STRING"
# Names that operators use for their internal columns.
CONFLICTING_COLUMNS = "row doc key keys host line lines count hash start tokens span spans variant result _salt".split()


def words(count, seed):
    """Generate `count` random words, including some common stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "is", "a", "to"]
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 8)))
        )
        for _ in range(count)
    ]


def prose(count, seed):
    """Generate a text of `count` random words."""
    return " ".join(words(count, seed))


def make_edge_case_rows():
    """Return rows covering nulls, empty, blank and very long texts, duplicates and an id shared by two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "?!"),
        (5, "Two WORDS"),
        (6, "Ünï 日本語 😀\x00 x y\x0bz ÉA"),
        (7, prose(40, 7)),
        (7, prose(40, 7)),
        (8, prose(30, 8)),
        (8, prose(30, 9)),
        (None, prose(30, 10)),
        (None, None),
        (-9, prose(40, 7)),
        (2**62, prose(220_000, 11)),
    ]


def make_df(spark, rows, schema=DOC_SCHEMA):
    """Create a three-partition DataFrame from `rows` and add every column in `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS))


def to_multiset(df, *columns):
    """Collect the given columns as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())


def preserves_conflicting_columns(df):
    """Return whether the columns added by `make_df` still have their original values."""
    return set(to_multiset(df, *CONFLICTING_COLUMNS)) == {tuple(CONFLICTING_COLUMNS)}


def brute_force_components(ids, values, is_linked):
    """Return the minimum id in each value's connected component, by comparing all pairs."""
    labels = list(range(len(values)))
    for i, value in enumerate(values):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(value, values[j]):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labeled_ids = [
        (label, doc_id) for label, doc_id in zip(labels, ids) if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [min_id_by_label.get(label) for label in labels]
