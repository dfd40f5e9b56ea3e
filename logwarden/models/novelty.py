"""Payload novelty scoring with a character-class bigram model.

The attack classifier only uses in-vocabulary tokens, so it misses punctuation, double encoding and
new types of attack. This model maps each payload to a sequence of character classes, with a separate
class for each punctuation mark, and learns the transition probabilities between classes from normal
payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log2,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    struct,
    substring,
    try_element_at,
)

from logwarden.models.naive_bayes import with_payload_key
from logwarden.operators.joins import lookup_join

# Character class patterns and their symbols, applied in order. Later patterns do not match earlier symbols.
_CHAR_CLASSES = {
    "[a-z]": "a",
    "[A-Z]": "A",
    "[0-9]": "0",
    r"[\p{L}\p{N}&&\P{ASCII}]": "u",
    r"\P{ASCII}": "U",
    r"\p{Cntrl}": "c",
}
_BOUNDARY_MARKER = "e"
# The classes above, the 32 ASCII punctuation marks, the space and the boundary marker.
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 34
_SMOOTHING = 0.1


def _char_transitions(payloads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per character-class bigram (``kind``, ``following``), including the payload's boundaries."""
    class_sequence = col("payload")
    for pattern, symbol in _CHAR_CLASSES.items():
        class_sequence = regexp_replace(class_sequence, pattern, symbol)
    bigrams = regexp_extract_all(
        concat(lit(_BOUNDARY_MARKER), class_sequence, lit(_BOUNDARY_MARKER)),
        lit("(?=(..))"),
        1,
    )
    return payloads.select(*passthrough_columns, explode(bigrams).alias("pair")).select(
        *passthrough_columns,
        substring("pair", 1, 1).alias("kind"),
        substring("pair", 2, 1).alias("following")
    )


def fit_char_bigram_model(normal_payloads: DataFrame) -> DataFrame:
    """Return each character class's count and ``followers`` map of transition counts (at most 40 rows of 40 entries)."""
    return (
        _char_transitions(normal_payloads)
        .groupBy("kind", "following")
        .count()
        .groupBy("kind")
        .agg(
            F.sum("count").alias("n_kind"),
            map_from_entries(collect_list(struct("following", "count"))).alias(
                "followers"
            ),
        )
    )


def _transition_surprisal() -> Column:
    """Return a transition's surprisal in bits. An unseen class is already penalized by the transition into it."""
    bigram_count = coalesce(try_element_at("followers", col("following")), lit(0))
    return -log2(
        (bigram_count + _SMOOTHING)
        / (coalesce("n_kind", lit(0)) + _SMOOTHING * _N_CHAR_CLASSES)
    )


def with_novelty_score(payloads: DataFrame, bigram_model: DataFrame) -> DataFrame:
    """Add ``surprise`` to distinct payloads: total surprisal in bits divided by the square root of the bigram count.

    The raw total would rank a long, benign name above a short probe, and the mean would let benign
    padding hide an attack. Square-root normalization is a compromise between the two.
    """
    keyed_payloads = with_payload_key(payloads)
    novelty_scores = (
        lookup_join(
            _char_transitions(keyed_payloads, "payload_key"),
            broadcast(bigram_model),
            ["kind"],
        )
        .groupBy("payload_key")
        .agg(
            F.round(F.sum(_transition_surprisal()) / sqrt(count("*")), 6).alias(
                "surprise"
            )
        )
    )
    return keyed_payloads.join(novelty_scores, "payload_key").select(
        *payloads.columns, "surprise"
    )
