"""Corpus pipeline: filter toxic documents, boilerplate, near duplicates and benchmark contamination, then tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the corpus tables. Every stage handles null ids and
texts, duplicate rows and empty input, and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.boilerplate import drop_boilerplate
from gaugeworks.llm.cli import main
from gaugeworks.llm.corpus import (
    stash_input_columns,
    read_corpus,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.jobs import load_sentencepiece_model, train_toxicity_model
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.toxicity import drop_toxic
from gaugeworks.workspace import drop_results, short_lived_results


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels. Null and empty texts score its base rate."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`. No rows are dropped, and null texts stay null.

    A page that would lose all its lines is left unchanged, so the next stage keeps one copy of heavily duplicated text.
    """
    cleaned_df = drop_boilerplate(
        stash_input_columns(docs, source="source", text="text"), may_empty=False
    )
    return restore_input_columns(
        cleaned_df, text="text", n_chars="bigint(length(text))"
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Null and blank texts count as duplicates of each other."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token `ids` ending in EOS, `n_tokens` and the round-trip check `is_lossless`. Null text counts as empty."""
    tokenized_df = load_sentencepiece_model(spark).round_trip(
        stash_input_columns(docs, text="text"), add_end=True
    )
    return restore_input_columns(
        tokenized_df,
        ids="ids",
        n_tokens="bigint(size(ids))",
        is_lossless="decoded = nvl(text, '')",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir)
    with short_lived_results(keep_last=True) as results:
        for _, stage in STAGES:
            docs = stage_to_storage(stage(spark, docs, sf_dir))
            drop_results(results, keep=1)
    return docs


if __name__ == "__main__":
    main([run])
