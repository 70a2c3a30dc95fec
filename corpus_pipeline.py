"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return the ``documents`` schema, recomputing ``n_chars`` when the text changes and
dropping any other columns, regardless of name. Nulls in columns other than ``text`` are preserved,
long texts are never truncated, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickstrata.llm.near_duplicates import drop_near_duplicates
from tickstrata.llm.packing import pack_documents
from tickstrata.llm.personal_data import find_personal_data
from tickstrata.llm.quality_classifier import score_quality
from tickstrata.llm.quality_rules import apply_quality_rules
from tickstrata.llm.queries import PACKING_VOCABULARY, trained_quality_model
from tickstrata.llm.tables import DOCUMENT_COLUMNS, read_corpus, resolve_vocabulary_path
from tickstrata.session import start_session
from tickstrata.sinks.scratch import (
    new_unique_folder,
    resolve_output_folder,
    scratch_scope,
)
from tickstrata.sinks.versions import Version, VersionStore


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    return _replace_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents scoring at least 0.5. The model is trained on the original labelled texts."""
    scored_df = score_quality(docs, trained_quality_model(spark, sf_dir))
    return scored_df.filter(col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plain and obfuscated PII. No rows are dropped; null texts become empty strings."""
    return _replace_text(find_personal_data(docs), "masked_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then pack the chunks into 2,048-token sequences."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage.

    Outputs are kept in ``output_dir``, which defaults to a new directory in shared storage. A
    stage's scratch data is released once its output is written. With ``resume``, stages already
    committed there for the same input path are skipped; the input data must not have changed.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    source = str(sf_dir)
    for name, stage in STAGES:
        store = VersionStore(output_folder / name)
        version = store.current() if resume else None
        if version is None or version.facts["source"] != source:
            with scratch_scope():
                version = _write_version(stage(spark, docs, sf_dir), store, source)
        source = version.facts["path"]
        docs = spark.read.parquet(source)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of every stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args(argv)
    spark = start_session()
    run(spark, args.data_dir, args.output_dir, args.resume)
    for name, _ in STAGES:
        path = (
            VersionStore(resolve_output_folder(spark, args.output_dir) / name)
            .current()
            .facts["path"]
        )
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _write_version(rows: DataFrame, results: VersionStore, source: str) -> Version:
    """Write each attempt to a unique directory and commit the version only if the write succeeds."""
    version = results.next(
        source=source, path=new_unique_folder(results.folder, "rows").path
    )
    rows.write.parquet(version.facts["path"])
    results.commit(version)
    return version


def _replace_text(docs: DataFrame, text_column: str) -> DataFrame:
    updated_df = docs.withColumns(
        {"text": col(text_column), "n_chars": length(text_column).cast("long")}
    )
    return updated_df.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
