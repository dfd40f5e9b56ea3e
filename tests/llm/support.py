"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

CORPUS_TABLES = ("documents", "benchmark")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_work0 _WORK1 _salt row document line line_no node key first earliest tile host n_words n_hit item_ids hit_spans "
    "contaminated kept n_removed_lines licenses category n_pii lang_pred Score predicted piece length offset words"
).split()


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba be di fo gu ka le mi no pu ra se ti vo zé",
) -> str:
    """Generate a text of random words with two to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


_LONG_TEXT = "\n".join(generate_text(random.Random(seed), 12) for seed in range(14_000))
_DUPLICATE_ROW = (5, generate_text(random.Random(-5), 30).upper(), "xx", "a", 1)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "a", 0),
    (3, " \n\t\r\n", "xx", None, 5),
    (4, _LONG_TEXT, "xx", "a", len(_LONG_TEXT)),
    _DUPLICATE_ROW,
    _DUPLICATE_ROW,
    (6, "one id with two texts, this is the first of them", None, "b", 1),
    (6, "and here is the second, which is quite different", "yy", "b", 1),
    (None, "a text that has no id, and more than thirty characters", "yy", "b", 1),
    (None, None, None, None, None),
    (-7, "😀 İß\x00   字 é", "yy", "b", 1),
    (8, "x" * 200_000, "xx", "a", 1),
]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    rows = [
        (i, text, "xx", sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a column with a dotted name and a map column."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        extra_columns | {"a.b": lit(1), "tags": create_map(lit("k"), lit(1))}
    )


def brute_force_components[T: Hashable](
    nodes: Iterable[T], has_edge: Callable[[T, T], bool]
) -> dict[T, frozenset[T]]:
    """Map each node to its connected component by checking every pair for an edge."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components
