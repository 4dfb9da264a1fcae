"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from quarterbook.llm.decontamination import find_benchmark_passages
from quarterbook.llm.language import identify_language, learn_profiles
from quarterbook.llm.licenses import scan_licenses
from quarterbook.llm.line_dedup import remove_repeated_lines
from quarterbook.llm.near_duplicates import similarity_classes
from quarterbook.llm.packing import pack_documents
from quarterbook.llm.substring_dedup import remove_repeated_passages
from quarterbook.llm.tables import read_table
from quarterbook.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from quarterbook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, extract_path
from quarterbook.llm.vector_search import to_integers, top_k

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_integers(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's labels. It is
    marked bad if the document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(extract_path(col("url")), r"/([0-9]+)(\.\w+|/)?\z", 1)
    is_bad = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    url_labels = pages.select("url", doc_id.try_cast("long").alias("doc_id")).join(
        labels, "doc_id"
    )
    return classify_urls(pages, url_labels, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions and notice matches, with the top match score."""
    mention_labels = col("mentions.label")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _concat_distinct(mention_labels).alias("base_labels"),
        _concat_distinct(concat(mention_labels, "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on two targets derived from the labels: ``junk``, then ``toxic``."""
    targets = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return train_chain(docs, targets, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and its predicted toxic flag."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, chain, rejecting=["toxic"]).select(
        "doc_id",
        col("rejected").alias("toxic"),
        col("probabilities")["toxic"].alias("score"),
        col("probabilities")["junk"].alias("junk_score"),
    )
