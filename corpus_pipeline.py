"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage but the last is a row filter that leaves all columns unchanged,
including null texts. Empty input produces empty output. `run` materializes each stage's output
before the next stage reads it, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.llm.corpus import read_corpus_table, stored
from rotorwatch.llm.decontamination import drop_contaminated
from rotorwatch.llm.exact_dedup import drop_exact_duplicates
from rotorwatch.llm.packing import pack_documents
from rotorwatch.llm.simhash import drop_near_duplicates
from rotorwatch.llm.toxicity import train_toxicity
from rotorwatch.sources.workspace import generate_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop rows with P(toxic) above 0.5.

    Rows are scored on their text only, so null or duplicate ids do not affect the result.
    """
    training_dfs = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(*training_dfs).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts are treated as equal. Identical rows are kept once. Null ids rank last.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the smallest id of each.

    Texts without words form one cluster. Identical rows are kept once. Null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy benchmark match, regardless of id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 4096-token sequences.

    A null or empty text yields only the end token. All rows are packed, regardless of id.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, write each to `<output_dir>/<stage>`, and return the last."""
    output_dir = output_dir or generate_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
