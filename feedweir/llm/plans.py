"""Plans that run each operator over a whole corpus with production settings.

A corpus is a directory containing `documents.parquet` (doc_id, text), `pages.parquet` (page_id,
url, html), `benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, quality). When an
operator rewrites texts or ids, its plan outputs their digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.llm import main_text, quality, url_rules
from feedweir.llm.decontamination import find_contamination
from feedweir.llm.identifiers import IDENTIFIERS
from feedweir.llm.line_templates import drop_template_lines
from feedweir.llm.near_duplicates import find_near_duplicate_groups
from feedweir.llm.packing import place_pieces
from feedweir.llm.sanitisation import TERM_KIND, sanitise
from feedweir.llm.shingles import Similarity
from feedweir.llm.substrings import remove_repeated_passages
from feedweir.llm.token_shards import index_shards, write_token_shards
from feedweir.llm.tokens import Vocabulary, chunk_documents
from feedweir.llm.url_rules import ALLOW, BLOCK, SiteRule
from feedweir.sources.dataset import PARSE_TASKS_SETTING
from feedweir.workspace import Workspace, materialize

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
# Keywords that flag a host as a gambling, drug, adult, advertising or spam site.
UNWANTED_HOST_WORDS = (
    "bets betting casino poker pills viagra adult porn xxx ads adserver spam".split()
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if `PARSE_TASKS_SETTING` is set."""
    df = spark.read.parquet(f"{corpus}/{name}.parquet")
    n_partitions = spark.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(n_partitions)) if n_partitions else df


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the uncased word BPE from `tokenizer_dir` (default: $TOKENIZER_DIR), with EOS id 1."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the size and spans of each document's word 10-gram overlap with benchmark items."""
    contamination = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove previously seen 20-word windows and report counts and a digest of each result."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus, "documents"))
    remaining_text = F.coalesce("text", F.lit(""))
    normalised_text = F.trim(
        F.regexp_replace(remaining_text, r"[\x09-\x0D]\s*|\x20\s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_table(spark, corpus, "documents"), load_word_vocabulary()
    )
    packed = place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text with a model trained on up to 300 markup-labelled pages."""
    pages = read_table(spark, corpus, "pages")
    sample = main_text.sample_pages(pages.select("html"), max_pages=300)
    model = main_text.train_extractor(materialize(main_text.label_by_markup(sample)))
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute quality metrics and score each document against those labelled high quality."""
    docs = read_table(spark, corpus, "documents")
    trusted = quality.select_trusted_documents(
        docs, read_table(spark, corpus, "labels")
    )
    return quality.evaluate_quality(
        docs, quality.fit_quality_model(docs, trusted)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, corpus, "documents"), Similarity(min_percent=85)
    )


def boilerplate_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines whose template occurs in at least five distinct texts."""
    cleaned = drop_template_lines(read_table(spark, corpus, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each URL by the site rules, falling back to rules mined from all pages."""
    pages = read_table(spark, corpus, "pages")
    mined = url_rules.mine_block_rules(
        url_rules.label_by_host_words(pages, UNWANTED_HOST_WORDS)
    )
    return url_rules.classify_urls(pages, mined, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def training_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all documents as binary token shards to the shared workspace and return their index."""
    output_dir = Workspace(spark, "tokens").path("shards")
    docs = read_table(spark, corpus, "documents")
    return index_shards(write_token_shards(docs, load_word_vocabulary(), output_dir))


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the personal identifiers (PII) in each document and the terms that disclose them."""
    spans = F.col("spans")
    fields = ("kind", "start", "end")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    identifier_spans = F.filter(spans, lambda span: span.kind != TERM_KIND)
    return sanitise(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in IDENTIFIERS),
        F.sha2(_format_spans(identifier_spans, *fields), 256).alias("base_sha256"),
        _format_spans(spans, *fields).alias("spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        near_copies,
        url_verdicts,
        boilerplate_lines,
        personal_data,
        document_quality,
        repeated_passages,
        benchmark_contamination,
        page_articles,
        packed_sequences,
        training_shards,
    )
}
