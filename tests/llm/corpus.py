"""Small synthetic corpora for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ta ma na ra lo po ni".split(),
    "bb": "sch ung ei ber zü keit ver lich".split(),
    "cc": "при ста ло ви ка не то ми".split(),
}


def prose(seed, n_words: int, lang: str = "aa") -> str:
    """Generate text from random pseudo-words; different seeds give almost no overlap."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def edited(text: str, positions, replacement: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{replacement}{position}"
    return " ".join(words)


def make_texts_df(spark, rows, partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with IDs from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "key _key _result spans cell root size start bucket accepted stays leaked tile part"
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*names.split(), "a.b"])
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
