"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized to the cluster's shared
storage, so losing an executor recomputes at most part of one stage. The quality labels and the
benchmark are read from the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.llm import quality
from feedweir.llm.decontamination import find_contamination
from feedweir.llm.line_templates import drop_template_lines
from feedweir.llm.near_duplicates import drop_near_duplicates
from feedweir.llm.packing import pack_documents
from feedweir.llm.plans import read_table, load_word_vocabulary
from feedweir.workspace import materialize


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that keeps input columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows and null ids are evaluated like any other row. Without labels, only the length
    and repetition rules apply.
    """
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    model = quality.fit_quality_model(docs, trusted_docs)
    return (
        quality.evaluate_quality(_wrap_documents(docs), model)
        .filter("kept")
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document, and update `n_chars`.

    Documents that contain only boilerplate are dropped. Null and empty texts, null ids and
    duplicate rows are retained.
    """
    cleaned_docs = drop_template_lines(_wrap_documents(docs), keep_first=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
        )
    is_boilerplate_only = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return (
        cleaned_docs.filter(~is_boilerplate_only)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 80% shingle overlap, keeping one lowest-id row per cluster.

    Rows with a null id or no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a ten-word overlap with a benchmark item. Null and empty texts are kept."""
    flagged_docs = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ids and position.

    A null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`. An empty corpus yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
