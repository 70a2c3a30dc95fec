"""Helpers for building small synthetic corpora and brute-force reference results."""

import random
from pathlib import Path

from tickstrata.literals import create_local_dataframe
from tickstrata.llm.tables import SCHEMAS

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñe".split()


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count=80):
    return " ".join(random_words(seed, count))


def documents(spark, texts, ids=None, sources=None):
    """Build a ``documents`` DataFrame, defaulting to sequential ids from 0 and a single source."""
    ids, sources = ids or range(len(texts)), sources or ["site"] * len(texts)
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"])


def write_tables(data_dir, **tables):
    """Write each DataFrame as a Parquet table in ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(Path(data_dir) / f"{name}.parquet"))
    return str(data_dir)


def records(df, order_by="doc_id"):
    """Collect rows as dictionaries sorted by ``order_by``, nulls last."""
    return df.toArrow().sort_by(order_by).to_pylist()


def column(df, name, order_by="doc_id"):
    return [row[name] for row in records(df, order_by)]


def brute_force_components(ids, is_linked):
    """Return each row's id, the minimum id in its connected component, and its degree."""
    nodes = range(len(ids))
    neighbours = [[j for j in nodes if j != i and is_linked(i, j)] for i in nodes]
    component_ids = {}
    for start in nodes:
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(ids[node], component_ids[node], len(neighbours[node])) for node in nodes]
