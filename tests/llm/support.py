"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SAMPLE_PROSE = (
    "The harbour was quiet when the first boats came back. Their crews had been out since midnight, and nobody "
    "wanted to talk about the weather. On the quay, a woman counted wooden crates while her brother argued with a "
    "trader over the price of ice. Gulls followed every move. By seven the market hall had opened, and the smell "
    "of coffee drifted across the square towards the old town, where most people were still asleep."
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    " leading  and trailing \t\r\n\x0b\x0c",
    "it's they'LL 'tis <|endoftext|> 12345 3.14",
    "no break     wide　 space \x1c\x1f \x85 end \x00",
    "ÉCOLE école İstanbul ΑΒΓ привет мир 漢字 かな 😀👩‍👩‍👧 é",
    "a a a a a a a\na a a a a a a\n \n \nb",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key document text_hash line lines node root bucket fingerprint new_text line_numbers findings gaps tail bytes "
    "owner kind start end assessment kept score margin piece length ids item offset host path rule digest payload "
    "vector list rank"
).split()


def make_documents_df(spark, rows: Sequence[tuple], *extra_columns: str) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` plus any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def make_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Assign each text a unique id, then append a duplicate row, a duplicate id and a row with a null id."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "another text under a used id"),
        (None, "a text that has no id at all"),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_random_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(SAMPLE_PROSE.split(), k=num_words))


def find_connected_components(
    items: Sequence[Hashable], are_linked: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for left, right in combinations(components, 2):
        if right not in components[left] and are_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_members_by_root(rows) -> set[frozenset]:
    """Group ``(member, root)`` rows by root and return the member sets."""
    members = {}
    for member, root in rows:
        members.setdefault(root, set()).add(member)
    return set(map(frozenset, members.values()))
