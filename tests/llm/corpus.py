"""Helpers for building small test corpora. All text is synthetic."""

import random

from orderhouse.llm.stop_words import STOP_WORDS

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key start version spans keep terms n_words licenses token_ids a.b".split()
)
_SYLLABLES = "ba ke lor mi nu pra sel ti vo wen dra gu".split()
_COMMON_WORDS = sorted(
    STOP_WORDS & set("the of and to in is that it for with was on".split())
)


def words(count, seed):
    """Generate random words: about a third English stop words, the rest pseudo-words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(count, seed):
    """Generate ``count`` random words, formatted as ten-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def apply_random_edits(tokens, num_edits, seed):
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(tokens)
    for index in sorted(rng.sample(range(len(result)), num_edits), reverse=True):
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        result[index : index + num_removed] = [f"x{rng.randrange(10**6)}"] * num_added
    return result


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples for order-independent comparison."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_component_min_ids(ids, edges):
    """Return the minimum ID in each row's connected component. ``edges`` are row index pairs."""
    min_ids, changed = list(ids), True
    while changed:
        changed = False
        for src, dst in edges:
            if min_ids[src] != min_ids[dst]:
                min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
                changed = True
    return min_ids
