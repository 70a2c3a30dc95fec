"""Test the five corpus pipeline stages. The junk documents and email addresses are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    column,
    documents,
    prose,
    records,
    write_tables,
    random_words,
)
from tickstrata.literals import create_local_dataframe
from tickstrata.llm.queries import PACKING_VOCABULARY
from tickstrata.llm.tables import (
    DOCUMENT_COLUMNS,
    SCHEMAS,
    read_corpus,
    resolve_vocabulary_path,
)
from tickstrata.sinks.scratch import materialize

FOOTER = "\nFollow us for more stories"
CLEAN_DOCS = {n: prose(n, 100) for n in range(30)} | {30: prose(30, 30_000)}
JUNK_DOCS = {n: "### ".join(random_words(n, 100)) for n in range(40, 60)}
EDGE_CASE_DOCS = {
    60: None,
    61: "",
    62: "too short",
    63: "again and " * 100,
    64: CLEAN_DOCS[1],
    65: CLEAN_DOCS[2] + " indeed",
    66: prose(66) + " ann@example.com or bob [at] example [dot] org",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = (
        {n: text + FOOTER for n, text in CLEAN_DOCS.items()}
        | JUNK_DOCS
        | EDGE_CASE_DOCS
    )
    docs_df = documents(
        spark, [*texts.values(), texts[3], prose(70)], [*texts, 3, None]
    )
    labels_df = create_local_dataframe(
        spark,
        [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | JUNK_DOCS],
        SCHEMAS["labels"],
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs_df, labels=labels_df
    )


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, corpus_dir):
    tokens = {}
    for row in records(corpus_pipeline.run(spark, corpus_dir), "piece"):
        tokens.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    expected = CLEAN_DOCS | {66: prose(66) + " [EMAIL] or [EMAIL]", None: prose(70)}
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY)))
    assert tokens.keys() == expected.keys()
    assert tokens == {
        n: [*tokenizer.encode(text).ids, 0] for n, text in expected.items()
    }


def test_many_near_duplicates_reduce_to_one_intact_document(spark):
    texts = [f"{prose(99, 200)}\n{prose(n, 4)}" for n in range(40)]
    filtered_df = corpus_pipeline.filter_by_rules(spark, documents(spark, texts), "")
    assert (
        column(corpus_pipeline.deduplicate(spark, filtered_df, ""), "text") == texts[:1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_standalone_stage_handles_edge_cases_column_collisions_and_empty_input(
    name, stage, spark, corpus_dir
):
    colliding_columns = (
        "kept",
        "clean_text",
        "predicted",
        "key",
        "masked_text",
        "piece",
        "length",
    )
    docs_df = read_corpus(spark, corpus_dir, "documents").withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert (
        name == "packing"
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert {*CLEAN_DOCS, None} <= set(column(result_df, "doc_id"))
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []


class RecordingStages:
    """Three stub stages that each drop one ID, record their calls and can simulate a task failure."""

    def __init__(self):
        self.ran = []
        self.working_files = []
        self.failing = None
        self.stages = [(name, self._stage(name, n)) for n, name in enumerate("abc")]

    def _stage(self, name, dropped_id):
        def run_stage(spark, docs_df, data_dir):
            self.ran.append(name)
            filtered_df = materialize(docs_df.filter(col("doc_id") != dropped_id))
            self.working_files += [
                Path(urlparse(file).path) for file in filtered_df.inputFiles()
            ]
            error_expr = raise_error("stopped").cast("string")
            return (
                filtered_df.withColumn("text", error_expr)
                if name == self.failing
                else filtered_df
            )

        return run_stage


@pytest.fixture
def noted(monkeypatch):
    recorder = RecordingStages()
    monkeypatch.setattr(corpus_pipeline, "STAGES", recorder.stages)
    return recorder


def test_failed_run_resumes_without_reusing_stale_outputs(spark, noted, tmp_path):
    input_dir = write_tables(tmp_path, documents=documents(spark, ["x"] * 5))
    output_dir = str(tmp_path / "out")
    corpus_pipeline.run(spark, input_dir, output_dir)
    noted.failing = "b"
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    noted.failing = None
    for _ in range(2):
        assert column(
            corpus_pipeline.run(spark, input_dir, output_dir, resume=True), "doc_id"
        ) == [3, 4]
    assert noted.ran == [*"abc", *"ab", *"bc"]
    assert noted.working_files and not any(
        file.exists() for file in noted.working_files
    )


def test_cli_reports_every_stage_even_when_no_rows_remain(
    spark, noted, tmp_path, capsys
):
    input_dir = write_tables(tmp_path, documents=documents(spark, ["x"] * 2))
    corpus_pipeline.main([input_dir, str(tmp_path / "out"), "--resume"])
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["a", "1"], ["b", "0"], ["c", "0"]]
