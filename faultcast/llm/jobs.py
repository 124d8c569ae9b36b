"""Named text, page and vector jobs: ``job(spark, tables_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm import (
    bit_fingerprints,
    line_quality,
    merkle,
    norm_buckets,
    packed_tokens,
    packing,
    pivot_search,
    source_mix,
    subword_lattice,
    tokens,
    url_rules,
    vector_search,
    weak_toxicity,
    whitening,
)
from faultcast.llm.texts import fold

URL_RULES = [
    url_rules.UrlRule("allow", "org/"),
    url_rules.UrlRule("block", "example.org/es/"),
    url_rules.UrlRule("block", "example.org/en/1"),
    url_rules.UrlRule("allow", "com/fr/"),
    url_rules.UrlRule("block", "com/de/"),
]

#: Scores from here on count as label 1.
SURE = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be fetched?  Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document does the training mix take, when sources weigh 5, 2, 1 in turn?"""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", source_mix.word_count("text").alias("words"))
    plays = source_mix.scheduled(source_mix.mixed(docs, size="words"))
    return plays.select("row.doc_id", "source", "size", "source_size", "target", source_mix.words_taken().alias("taken"), source_mix.first_slot().alias("first_slot"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document's tokens go, when all are packed into as few 4096-token sequences as possible?"""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.packed_documents(docs, tokens.tokenizer_file())


def write_packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as packed token rows, ready for a training loader."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return packed_tokens.packed_rows(docs, tokens.tokenizer_file())


def trace_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do fingerprints tell how much of a document an edit changed?  Each document against an edited copy and its successor."""
    return merkle.edit_report(table(spark, tables_dir, "documents").select("doc_id", "text"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?  Fingerprint and group of every document."""
    return bit_fingerprints.link_documents(table(spark, tables_dir, "documents").select("doc_id", "text"))


def judged(scores: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, whether its label was held out, score, and 1 where the score reaches the threshold."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document's text?  Learned from three quarters of the quality labels."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 4) == 2
    model = line_quality.quality_model(docs, table(spark, tables_dir, "labels").where(~held_out))
    return judged(line_quality.scored_texts(docs, model), held_out)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic?  Learned from two thirds of the toxicity labels."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    model = weak_toxicity.toxicity_model(docs, table(spark, tables_dir, "labels").where(~held_out))
    return judged(line_quality.scored_texts(docs, model), held_out)


def score_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each text under a language model of the corpus?  Learned from six sevenths of the documents."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 7) == 2
    scores = subword_lattice.text_probabilities(docs, ~held_out, tokens.tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten documents answer each benchmark item best, by the terms they share?"""
    items, docs = table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents")
    return norm_buckets.ranked_documents(items.select("item_id", "text"), docs.select("doc_id", "text"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in 32 uncorrelated components of variance 1, on a grid of 1/64."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whitened(vectors, scale=64, offset=1_000_000)


def find_largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one, exactly, on a grid of 1/256."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return pivot_search.best_products(vectors.where("vec_id % 50 = 0"), vectors, scale=256)
