"""Queries that run the corpus operators on the full tables in a data directory."""

from datetime import datetime, timezone
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.llm.archives.bundles import read_archive, write_archive
from wardbook.llm.decontamination.overlap import find_benchmark_overlap
from wardbook.llm.dedup.groups import near_duplicate_groups
from wardbook.llm.dedup.minhash import Similarity
from wardbook.llm.language.fusion import identify_languages
from wardbook.llm.language.pages import (
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from wardbook.llm.language.text_model import fit_text_model
from wardbook.llm.quality.classifier import (
    GOOD_SCORE_THRESHOLD,
    fit_quality_rules,
    score_quality,
)
from wardbook.llm.tables import read_corpus_table
from wardbook.llm.tokens.bpe import build_lexicon, encode_texts
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.llm.tokens.shards import read_token_shards, write_token_shards
from wardbook.llm.toxicity import fit_severity_model, score_toxicity
from wardbook.sources.scratch import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = score_quality(docs, fit_quality_rules(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, Similarity(shingle_words=2, min_percent=80))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each one's offset, size and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_shards(docs, output_dir, TokenizerDefinition.load(), end_id=2)
    return read_token_shards(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's severity from 0 (harmless) to 3, training on binary labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_severity_model(docs, labels, split_top_grade=3))
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "severity", "expected_severity"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (`doc_id`) and raw page (`page_id`).

    Pages also supply their declared HTML language and URL host. Documents use `source` as the host.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        *alias_columns(
            text=extract_visible_text("html"),
            host=extract_host("url"),
            declared=extract_declared_language("html"),
        ),
    )
    doc_texts = docs.select("doc_id", "text", F.col("source").alias("host"))
    texts = doc_texts.unionByName(pages, allowMissingColumns=True)
    return identify_languages(
        texts,
        fit_text_model(docs),
        ["doc_id", "page_id"],
        host="host",
        declared="declared",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, then read back each page's record metadata."""
    output_dir = new_scratch_path(spark, "archive")
    write_archive(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir,
        datetime.now(timezone.utc),
    )
    records = read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    lexicon = build_lexicon(docs, TokenizerDefinition.load())
    return encode_texts(docs, lexicon, packed=True, decode=True).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sql_definition(name: str) -> str:
    """Load the reference DuckDB SQL for the named query. The SQL is not designed to scale."""
    return (
        (files("wardbook.llm") / "sql" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
