"""Document toxicity scoring that is robust to obfuscated spellings.

Each text is deobfuscated with a character model trained on the whole corpus, then scored with a
lexicon trained on labelled documents. Scores use no features other than the text.
"""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, xxhash64

from daybook.llm.arrays import with_slicing
from daybook.llm.character_model import CharacterModel
from daybook.llm.corpus import sanitize_text
from daybook.llm.deobfuscation import deobfuscate
from daybook.llm.lexicon import Lexicon
from daybook.llm.workers import map_values
from daybook.storage import checkpoint

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining a broadcast `CharacterModel` and a `Lexicon`."""

    characters: Broadcast
    lexicon: Lexicon

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Train the character model on all of `docs` and the lexicon on the labelled subset.

        `labels` has columns `doc_id` and `toxic` (0 or 1). At most `max_examples` labelled ids are
        sampled by hash. Labels with a null in either column are ignored. Duplicate ids and texts
        count once, and are treated as toxic if any of their labels is toxic.
        """
        char_model = docs.sparkSession.sparkContext.broadcast(
            CharacterModel.train(docs)
        )
        any_toxic = bool_or(col("toxic").cast("boolean")).alias("toxic")
        sampled_labels = (
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(any_toxic)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        deduplicated = labelled.groupBy(sanitize_text().alias("text")).agg(any_toxic)
        deobfuscate_batch = with_slicing(
            lambda texts: deobfuscate(texts, char_model.value)
        )
        examples = deduplicated.withColumn(
            "text", map_values(col("text"), deobfuscate_batch, "string")
        )
        return cls(char_model, Lexicon.train(checkpoint(examples)))

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""
        score_batch = with_slicing(
            lambda texts: self.lexicon.score(deobfuscate(texts, self.characters.value))
        )
        return map_values(text, score_batch, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` between 0 and 1 for each row of `docs`.

    Text is scored without truncation or a shuffle; null text or text with no words scores 0.
    Duplicate rows and null ids are preserved; extra columns are ignored.
    """
    return docs.select("doc_id", model.score(sanitize_text()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(sanitize_text()) < threshold)
