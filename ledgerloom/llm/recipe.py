"""Production settings shared by the queries, the CLI and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.mixing import MixPolicy
from ledgerloom.llm.pii.detector import Detector, TrainingPolicy
from ledgerloom.llm.pii.examples import generate_synthetic_examples
from ledgerloom.llm.tokens.encoding import Encoding, vocabulary_path

NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
MIX_POLICY = MixPolicy(weights=(5, 2, 1), budget=1.5, max_repeats=2)
MODEL_VOCABULARY = "word_bpe_49k.json"
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def tune_for_text(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless the session already sets it. This does not affect results.

    Document batches reach Spark's 64 MB default, and both the JVM and Python buffer several batches per task.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def quality_vocabularies(vocabulary_dir: str | None = None) -> list[str]:
    return [vocabulary_path(name, vocabulary_dir) for name in QUALITY_VOCABULARIES]


def packing_encoding(vocabulary_dir: str | None = None) -> Encoding:
    return Encoding(vocabulary_path(MODEL_VOCABULARY, vocabulary_dir), end_id=0)


def store_encoding(vocabulary_dir: str | None = None) -> Encoding:
    return Encoding(vocabulary_path(MODEL_VOCABULARY, vocabulary_dir), end_id=2)


def train_synthetic_detector(docs: DataFrame) -> Detector:
    """Train a PII detector on synthetic examples generated from an unlabelled corpus."""
    policy = TrainingPolicy()
    return Detector.fit(generate_synthetic_examples(docs, policy.max_examples), policy)
