"""Corpus queries over the tables under one input root, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    bpe,
    embeddings,
    fill_in_middle,
    filter_audit,
    html_text,
    imatch,
    lines,
    mixing,
    passages,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from linkgraph.sources.tables import read_table


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line, and how many lines each has lost."""
    return lines.without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def near_equal_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines of 20 characters or more that nearly repeat an earlier one, letter by letter.

    This finds menus, notices and signatures that differ in a number, a name or their case.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs, lines.characters_of, shortest=20)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles, at most four bits apart."""
    return simhash.simhash_groups(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def byte_pair_encoding(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as counts and digests."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encoding_digest(bpe.encode_texts(docs, ranks))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_on_labels(docs, read_table(spark, root, "labels"))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that brings the sources to their target weights."""
    return mixing.mixing_report(read_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def word_piece_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_counts.token_counts(read_table(spark, root, "documents").select("doc_id", "text"), list(ranks))


def vocabulary_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words, tokens and unknown words of each document by the vocabulary in ``word_pieces``, to size training runs."""
    pieces = [row.piece for row in read_table(spark, root, "word_pieces").select("piece").distinct().collect()]
    return token_counts.word_piece_counts(read_table(spark, root, "documents").select("doc_id", "text"), pieces)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier documents have, as counts and a digest of what is left."""
    kept = passages.without_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label that have a cosine of 0.98 or more with others, and the groups that they form."""
    return embeddings.near_duplicate_embeddings(read_table(spark, root, "embeddings"), threshold=0.98)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprints of all documents and of an edited form of each."""
    return imatch.fingerprint_report(read_table(spark, root, "documents"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


#: What may be crawled: the longest rule that fits an address decides.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address or by how its host is linked."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judged_pages(read_table(spark, root, "pages").select("page_id", "url", "html"), rules).drop("url")


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged to have its middle filled in, and rebuilt from that, as sizes and digests."""
    rows = fill_in_middle.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"), seed=1, plain=10, spm=20)
    rebuilt = fill_in_middle.with_restored_texts(rows)
    about = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256")
    return rebuilt.select(*about, F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))


def quality_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes at each place of each order, by language."""
    return filter_audit.filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
