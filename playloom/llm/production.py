"""Production settings for corpus preparation, shared by the predefined queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.byte_bpe import Vocabulary
from playloom.llm.mixing import Mixture, MixtureConfig, cyclic_weights, plan_mixture
from playloom.llm.quality import fit_quality_model, score_quality

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a classifier on the quality labels that are not held out, then score all documents."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(docs, fit_quality_model(docs, train_labels), QUALITY_THRESHOLD)


def plan_default_mixture(docs: DataFrame, whole_documents: bool = False) -> Mixture:
    """Plan a mixture the size of the corpus that uses each document at most three times."""
    config = MixtureConfig(share=1.0, max_epochs=3, whole_documents=whole_documents)
    return plan_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS), config)


def load_default_vocabulary() -> Vocabulary:
    """Load the multilingual vocabulary from $TOKENIZER_DIR."""
    return Vocabulary.load(RANK_FILE)
