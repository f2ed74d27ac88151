"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo yu zß ñe".split()
COMMON_WORDS = "the of and to in is that with".split()

# Internal and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key node row size chunk component bucket first line draw queue block tie others ids score "
    "kept license is_first n_removed n_lines a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate seeded random text in which about 30% of the words come from ``COMMON_WORDS``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c\n"),
    (903, "x"),
    (904, "!!! 123 ???"),
    (905, "Nul\0 ! and  wide  　spaces, it's É é İ 日本語 🙂🙂 <|endoftext|>."),
    (906, generate_text(906, 25_000)),
    (907, "a" * 3000),
    (908, generate_text(908, 90)),
    (908, generate_text(908, 90)),
    (908, generate_text(909, 90)),
    (None, generate_text(910, 90)),
    (None, None),
    (-5, generate_text(911, 40)),
    (2**62, generate_text(912, 40)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    fields = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", *extra_columns], pa.string()),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(rows: list[dict], *output_columns: str) -> None:
    """Assert that, of the conflicting columns, exactly ``output_columns`` were overwritten."""
    for name in CONFLICTING_COLUMNS:
        assert all(
            (row[name] == name) != (name in output_columns) for row in rows
        ), name


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, asserting that there are no duplicate column names."""
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def brute_force_components(
    sets: Sequence[set[Hashable]], threshold_percent: int
) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            overlap = len(left & right)
            if left and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels
