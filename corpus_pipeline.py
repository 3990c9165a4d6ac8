"""From raw documents to token ids of a cleaned and balanced corpus.

Each stage takes the documents its predecessor kept and decides on all of
them: toxic documents go, lines that earlier documents hold are cut, one
document of each near-duplicate group stays, low-quality text is thinned out
until it makes up no more than its largest share while smaller languages are
repeated, and what remains is encoded.  Every stage's result is written as Parquet before the next begins,
so a lost executor never repeats earlier stages.

Defined results: a row with a null text passes every stage and has no tokens;
rows without an id are never duplicates of others.  An empty table gives an
empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm import bpe, line_dedup, mixing, simhash, toxicity
from draftscope.session import new_work_dir
from draftscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents with a toxic sentence; learns from the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").where(toxicity.fold(F.col("doc_id"), 5) != 0)
    return toxicity.without_toxic(docs, toxicity.fit(toxicity.examples(docs, labels)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that a document with a smaller id already has."""
    return line_dedup.with_unique_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out low-quality text that exceeds its largest share, and repeats documents of small languages."""
    labelled = mixing.labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    return mixing.resampled(docs, mixing.document_rates(docs, labelled, mixing.balanced))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
