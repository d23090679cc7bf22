"""Public tokenizer files and what tasks keep of them.

The driver reads a vocabulary file and ships its bytes (a few MB) to the tasks,
so executors need no copy of the file.
"""

import os
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Entries that a task's word memory holds at most.
MEMORY_WORDS = 1_000_000


def vocabulary_path(name: str) -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of the vocabulary file at ``path``, for use in tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Remembered(dict):
    """Results of ``work`` by word, worked out at first use.

    Words repeat so often that most lookups never leave the dictionary.  When
    it is half full its entries become the older ones, which are dropped the
    next time unless they were used again.
    """

    def __init__(self, work: Callable, most: int = MEMORY_WORDS):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.work(word)
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found
