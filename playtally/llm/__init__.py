"""Training-data preparation for language models: language ID, deduplication, mixing and tokenization."""

from pyspark import cloudpickle

import playtally

# Serialize library code with each task so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(playtally)
