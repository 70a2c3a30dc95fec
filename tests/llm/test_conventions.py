"""Contract tests: every operator must handle empty input and avoid column name collisions."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import prose
from tests.support import assert_same_table
from tickstrata import llm
from tickstrata.definitions import definition
from tickstrata.literals import create_local_dataframe
from tickstrata.llm import queries
from tickstrata.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tickstrata.llm.embedding_dedup import embedding_components
from tickstrata.llm.licences import scan_licences
from tickstrata.llm.main_text import extract_main_text
from tickstrata.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from tickstrata.llm.packing import pack_documents
from tickstrata.llm.personal_data import find_personal_data
from tickstrata.llm.quality_classifier import fit_quality_model, score_quality
from tickstrata.llm.quality_rules import apply_quality_rules
from tickstrata.llm.sharding import assign_shards
from tickstrata.llm.tables import resolve_vocabulary_path

RANKS = read_ranks(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
INPUT_SCHEMA = (
    "doc_id BIGINT, text STRING, source STRING, url STRING, html STRING, quality INT,"
    " embedding ARRAY<FLOAT>"
)
OPERATORS = {
    "rules": apply_quality_rules,
    "join": jaccard_classes,
    "deduplication": drop_near_duplicates,
    "personal_data": find_personal_data,
    "packing": lambda df: pack_documents(
        df, resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    ),
    "tokens": lambda df: decode_ids(encode_texts(df, RANKS), RANKS),
    "main_text": extract_main_text,
    "classifier": lambda df: score_quality(df, fit_quality_model(df, df)),
    "licences": scan_licences,
    "sharding": lambda df: assign_shards(df, 2),
    "embeddings": lambda df: embedding_components(df, id_column="doc_id"),
}


@pytest.fixture(scope="module")
def rows(spark):
    non_null_rows = [
        (
            n,
            prose(n // 2) + "\nAll rights reserved.",
            "s",
            "//h",
            prose(n),
            n % 2,
            [1.0, n // 2],
        )
        for n in range(12)
    ]
    return create_local_dataframe(spark, [*non_null_rows, [None] * 7], INPUT_SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_name_collisions_and_empty_input(name, rows):
    source_code = "".join(
        file.read_text() for file in Path(llm.__file__).parent.glob("*.py")
    )
    extra_columns = {
        *re.findall(r'"([a-z_][a-z_0-9]*)"', source_code),
        "position",
    } - set(rows.columns)
    baseline = OPERATORS[name](rows).toArrow()
    actual = OPERATORS[name](
        rows.withColumns(dict.fromkeys(extra_columns, lit("mine")))
    ).toArrow()
    assert_same_table(actual.select(baseline.column_names), baseline)
    if name != "packing":
        for column_name in extra_columns - set(baseline.column_names):
            assert set(actual[column_name].to_pylist()) == {"mine"}
    assert_same_table(OPERATORS[name](rows.limit(0)), baseline[:0])


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "near_duplicate_classes", "embedding_duplicates"]
)
def test_reports_match_reference_sql(name, spark, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(definition(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir), expected)
