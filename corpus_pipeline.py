"""Pipeline that converts raw documents to token IDs for language model training.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. The first four stages only filter rows and preserve the input
schema and values. All stages accept empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.decontamination.overlap import find_benchmark_overlap
from wardbook.llm.dedup.groups import drop_near_duplicates
from wardbook.llm.dedup.minhash import Similarity
from wardbook.llm.language.fusion import identify_languages
from wardbook.llm.language.text_model import UNDETERMINED, fit_text_model
from wardbook.llm.quality.classifier import (
    GOOD_SCORE_THRESHOLD,
    fit_quality_rules,
    score_quality,
)
from wardbook.llm.tables import read_corpus_table
from wardbook.llm.tokens.bpe import build_lexicon, encode_texts
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.operators.lookup import lookup
from wardbook.sources.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_CONFIDENCE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using rules fitted on the labels in `sf_dir`.

    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    If there are no quality labels, the input is returned unchanged.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    if labels.dropna(subset=["doc_id", "quality"]).isEmpty():
        return docs
    rules = fit_quality_rules(read_corpus_table(spark, sf_dir, "documents"), labels)
    scored_df = score_quality(_pack_original_columns(docs), rules)
    return scored_df.filter(F.col("score") >= GOOD_SCORE_THRESHOLD).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents likely to be in a language present in the documents table in `sf_dir`.

    Rows whose text is null, empty or has no letters are dropped. `source` is used as the host, and
    the row's existing `lang` is ignored. Duplicate rows are either all kept or all dropped.
    """
    model = fit_text_model(read_corpus_table(spark, sf_dir, "documents"))
    join_keys = ["doc_id", "source", "text_hash"]
    packed_df = _pack_original_columns(docs, "doc_id", "source").withColumn(
        "text_hash", F.xxhash64("text")
    )
    rejected_df = identify_languages(packed_df, model, join_keys, host="source").filter(
        (F.col("language") == UNDETERMINED)
        | (F.col("confidence") < MIN_LANGUAGE_CONFIDENCE)
        | (F.col("letter_bytes") == 0)
    )
    filtered_df = lookup(
        packed_df,
        rejected_df.select(*join_keys).distinct(),
        join_keys,
        "anti",
        match_nulls=True,
    )
    return filtered_df.select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest ID per group.

    The threshold is 80% Jaccard similarity on five-word shingles. Exact duplicate rows are also
    deduplicated. Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word n-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    overlap_df = find_benchmark_overlap(
        _pack_original_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source, token IDs, token count and decoded-text hash.

    Null or empty text produces no tokens. Consumers can use the hash to verify their own decoding.
    """
    lexicon = build_lexicon(docs, TokenizerDefinition.load())
    return encode_texts(docs, lexicon, decode=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is checkpointed as Parquet under its name, in `output_dir` (default: a new shared
    scratch directory). The next stage reads that checkpoint, so executor loss never triggers
    recomputation of an earlier stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def _pack_original_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `text`, `columns` and a `row` struct that protects the originals from overwrites."""
    return docs.select("text", *columns, F.struct("*").alias("row"))
