"""Production settings for the corpus jobs and the corpus pipeline."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from creditlake.functions.columns import nested_literal
from creditlake.llm.mixing import MixtureLevel, sample_mixture
from creditlake.llm.quality import QualityModel, fit_quality_model
from creditlake.sources.tables import read_table

logger = logging.getLogger(__name__)

REPEAT_WINDOW_BYTES = 400
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 16
EOD_TOKEN_ID = 0
NUM_NEIGHBOURS = 5
TARGET_RECALL = 0.92
QUERY_INTERVAL = 50
QUANTIZATION_SCALE = 256

SECRET_CONFIG_KEY = "spark.creditlake.pseudonym.secret"
_PUBLIC_TRIAL_SECRET = "not a secret: for trial runs only"

# Documents have no domain column, so it is derived from the source. Unlisted sources form one additional domain.
SOURCES_BY_DOMAIN = {
    "web": [f"src{number}" for number in range(0, 10)],
    "news": [f"src{number}" for number in range(10, 14)],
    "books": [f"src{number}" for number in range(14, 18)],
    "science": [f"src{number}" for number in range(18, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.40, "news": 0.20, "books": 0.25, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
DEFAULT_WEIGHT = 0.05
CORPUS_SHARE = 0.8
MAX_EPOCHS = 2.0


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the production vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If unset, use a public key that lets anyone reverse the pseudonyms."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logger.warning(
        "%s is not set: pseudonyms are made with a published key and protect nothing",
        SECRET_CONFIG_KEY,
    )
    return _PUBLIC_TRIAL_SECRET


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_quality_model(docs: DataFrame, tables_dir: str) -> QualityModel:
    """Fit a quality model on `docs`, excluding the held-out labels."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, tables_dir, "labels").filter(~is_held_out())
    )


def domain() -> Column:
    """Map a document's source to its domain, or to null if the source is not listed."""
    domain_by_source = {
        source: name
        for name, sources in SOURCES_BY_DOMAIN.items()
        for source in sources
    }
    return nested_literal(domain_by_source, "map<string, string>")[col("source")]


def build_training_mixture(docs: DataFrame) -> DataFrame:
    """Sample the training mixture, weighted by domain, then by language, then equally across sources."""
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS, DEFAULT_WEIGHT),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, DEFAULT_WEIGHT),
        MixtureLevel("source"),
    ]
    return sample_mixture(
        docs, levels, corpus_share=CORPUS_SHARE, max_epochs=MAX_EPOCHS
    )
