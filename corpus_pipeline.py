"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.decontamination import clean_documents
from eventlens.llm.jaccard import distinct_documents
from eventlens.llm.mixing import mixed_documents
from eventlens.llm.quality import good_documents
from eventlens.llm.sharding import sharded_documents
from eventlens.sources.storage import new_work_dir
from eventlens.sources.tables import read_table

STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` of the folder ``sf_dir``."""
    work = new_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
