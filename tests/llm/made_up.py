"""Synthetic text for tests. No word, passage or document here comes from a real source."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er is on ul".split()


def make_words(
    count: int, seed: object, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object, syllables: list[str] = _SYLLABLES) -> str:
    return " ".join(make_words(count, seed, syllables))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long text, duplicate rows and ids, and extreme ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "één"),
        (904, make_text(40_000, "long")),
        (905, make_text(90, "twice")),
        (905, make_text(90, "twice")),
        (906, make_text(90, "reused")),
        (906, make_text(90, "reused again")),
        (None, make_text(90, "no id")),
        (None, None),
        (-(2**63), make_text(90, "least")),
        (2**63 - 2, "日本語のテキスト 😀 " * 30),
    ]


def with_colliding_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each set to its own name."""
    colliding_names = (*names, "key_id", "key_text", "input_text", "odd.name")
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in colliding_names))


def assert_colliding_columns_preserved(result: DataFrame, *names: str) -> None:
    rows = result.collect()
    assert rows
    for name in (*names, "key_id", "key_text", "input_text", "odd.name"):
        assert {row[name] for row in rows} == {name}


def sorted_tuples(rows) -> list[tuple]:
    """Return rows as plain tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
