"""Jobs that run each operator, with its production settings, on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeworks.llm.boilerplate import drop_boilerplate
from gaugeworks.llm.corpus import in_fold, read_corpus
from gaugeworks.llm.decontamination import with_contamination
from gaugeworks.llm.ppm import ppm_scores, train_ppm
from gaugeworks.llm.sentence_pieces import SentencePieceModel
from gaugeworks.llm.simhash import near_duplicate_groups
from gaugeworks.llm.spotsigs import signature_classes
from gaugeworks.llm.suffixes import remove_repeats
from gaugeworks.llm.token_counts import with_token_counts
from gaugeworks.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from gaugeworks.llm.unigram import unigram_scores
from gaugeworks.llm.vocabularies import vocabulary_path
from gaugeworks.llm.warc import read_archived_pages, write_pages
from gaugeworks.workspace import Workspace

# Size of the model's context window, in tokens.
CONTEXT_TOKENS = 2048

_N_BYTES = "bigint(nvl(octet_length(text), 0)) AS n_bytes"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    return remove_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        _N_BYTES,
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one fifth for evaluation."""
    return train_toxicity(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = with_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return drop_boilerplate(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return with_contamination(docs, read_corpus(spark, data_dir, "benchmark")).drop(
        "text"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents that share most of their spot signatures to the same class."""
    return signature_classes(read_corpus(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 4 per edge)."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte PPM and word unigram models trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    baseline = unigram_scores(docs, train_docs).dropDuplicates(["doc"])
    scores = (
        ppm_scores(docs, train_ppm(train_docs))
        .join(baseline, "doc")
        .withColumn("held_out", held_out)
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back."""
    output_dir = archive_dir or Workspace.scratch(spark).path("archives")
    write_pages(read_corpus(spark, data_dir, "pages"), output_dir)
    return read_archived_pages(spark, output_dir)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and word-level BPE tokens, and flag documents that exceed the context window."""
    counted = with_token_counts(
        read_corpus(spark, data_dir),
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
    )
    return counted.selectExpr(
        "doc_id", _N_BYTES, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def load_sentencepiece_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SentencePieceModel:
    """Load the SentencePiece model used to encode the corpus."""
    return SentencePieceModel(
        spark, vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return SHA-256 digests of the ids and the decoded text."""
    model = load_sentencepiece_model(spark, tokenizer_dir)
    return model.round_trip(read_corpus(spark, data_dir), add_end=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
