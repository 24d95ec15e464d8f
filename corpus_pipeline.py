"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, personal data is replaced, sources are mixed to
their weights, and the mix is tokenised and packed. Each stage takes the session, the documents that the stage before
it kept and the folder of tables; all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.common import stored, table
from fundspark.llm.mixing import mixed_documents
from fundspark.llm.neardup import near_duplicates
from fundspark.llm.packing import pack_documents
from fundspark.llm.personal import without_personal_data
from fundspark.llm.queries import held_out, vocabulary_path
from fundspark.llm.toxicity import score_toxicity, train_chain


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.3 or more."""
    chain = train_chain(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, chain).where("toxicity.score < 0.3").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, once if its row is repeated."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def anonymised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the text by its kind; ``n_chars`` follows the new text."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2, 3 in turn."""
    return mixed_documents(docs, weights=(1, 2, 3))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [("toxicity", without_toxic), ("near duplicates", without_near_copies), ("personal data", anonymised),
          ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, each one's result stored before the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
