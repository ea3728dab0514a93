"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta ka lo mi na ru so pe".split(),
    "bb": "schw ung ei ber ach tz ö en".split(),
    "cc": "да но ки ре ло ва ст ый".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "no\xa0break\u2003here \x1c\x85 É é",
    "\U0001f393 e\u0301 \0 nul",
    "a\n\na\n a\na\r\n \n \na",
    "#*$%&|<> 12345 !!",
)


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(("", "", "", "", ",", ".", ".\n")) for word in tokens
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame that is opaque to the optimizer. Short rows are padded with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of ``names``, plus one with a dot in its name."""
    return df.withColumns(dict.fromkeys((*names, "odd.name"), lit("mine")))


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Pandas|InArrow", capsys.readouterr().out))
