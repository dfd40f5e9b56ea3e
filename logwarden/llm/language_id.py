"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log relative frequency in each language, with a floor for
languages that lack it. An out-of-vocabulary word gets the mean score of its longest known n-grams, backing
off to shorter n-grams down to single letters if none match. All words in a text are weighted equally.

The model is a table of every word and n-gram seen in training. Common words are also broadcast and scored
map-side; all other words are scored by joining to the table.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    when,
)

from logwarden.llm.documents import document_key, join_annotations, sanitized_text
from logwarden.llm.spans import (
    extract_substrings,
    find_words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_utf8_start_byte,
    to_struct_array,
    text_bytes,
)
from logwarden.llm.tasks import broadcast_model, stored, text_slices, text_udf
from logwarden.operators.frames import with_column_once
from logwarden.storage.scratch import materialize

UNDETERMINED = "und"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}]"
# Sentinel size that marks whole words in the model tables; any other size is an n-gram length.
_WHOLE_WORD = 0
_COUNTING_SLICE_BYTES = 4 * 2**20
_COUNTS_SCHEMA = "lang string, size int, feature string, n long"
_PARTIAL_SCORES_SCHEMA = (
    "n_words long, has_letter boolean, gains array<double>, other_words array<string>"
)


def _extract_char_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return character n-grams and their source word indices. For sizes above 1, words are space-padded at both ends."""
    words = words.cast(pa.string())
    padded = pc.binary_join_element_wise("", words, "", " ") if size > 1 else words
    data, _ = text_bytes(padded)
    char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    lengths = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(lengths - size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    return extract_substrings(
        data, char_offsets[starts], char_offsets[starts + size]
    ), lengths_to_parent_indices(ngram_counts)


def _sum_feature_counts(
    langs: pa.Array,
    row_indices: np.ndarray,
    size: int,
    features: pa.Array,
    n: np.ndarray,
) -> pa.RecordBatch:
    """Sum ``n`` by language and feature, taking each feature's language from its source row."""
    encoded_langs = langs.dictionary_encode()
    counts = pa.table(
        {
            "lang": encoded_langs.indices.take(row_indices),
            "feature": features.cast(pa.string()),
            "n": n,
        }
    )
    sums = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    lang, feature, total = (
        sums[name].combine_chunks() for name in ("lang", "feature", "n_sum")
    )
    sizes = np.full(len(sums), size, np.int32)
    return pa.record_batch(
        {
            "lang": encoded_langs.dictionary.take(lang),
            "size": sizes,
            "feature": feature,
            "n": total,
        }
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part]
        for batch in batches
        for part in text_slices(batch["text"], _COUNTING_SLICE_BYTES)
    ):
        words = find_words(pc.utf8_lower(rows["text"]), _WORD_CHAR_PATTERN)
        yield _sum_feature_counts(
            rows["lang"],
            words.owner,
            _WHOLE_WORD,
            words.strings(),
            np.ones_like(words.owner),
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], max_gram: int
) -> Iterator[pa.RecordBatch]:
    for words in batches:
        for size in range(1, max_gram + 1):
            ngrams, word_indices = _extract_char_ngrams(words["feature"], size)
            yield _sum_feature_counts(
                words["lang"],
                word_indices,
                size,
                ngrams,
                words["n"].to_numpy()[word_indices],
            )


@stored
def _feature_counts(labelled: DataFrame, max_gram: int) -> DataFrame:
    """Count the occurrences of each word and n-gram per language."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))

    texts = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    word_counts = materialize(
        sum_counts(texts.mapInArrow(_count_words, _COUNTS_SCHEMA))
    )
    return word_counts.union(
        sum_counts(
            word_counts.mapInArrow(
                partial(_count_ngrams, max_gram=max_gram), _COUNTS_SCHEMA
            )
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """Materialized feature ``counts`` and their ``totals`` by language and size."""

    counts: DataFrame
    totals: dict[tuple[str, int], int]
    max_entries: int

    @property
    def languages(self) -> list[str]:
        """The languages in code-point order, which is also the order of every ``gains`` array."""
        return sorted({lang for lang, _ in self.totals})

    def by_language(self, gain_fn: Callable[[int], Column]) -> Column:
        """Build the ``gains`` array column by calling ``gain_fn`` with each language index."""
        return (
            array(*map(gain_fn, range(len(self.languages))))
            .cast("array<double>")
            .alias("gains")
        )

    def _entries(self, size: int) -> DataFrame:
        """Return the ``frequency`` and ``gain`` (log ratio to the floor) per language for features of this size."""
        totals = [self.totals.get((lang, size), 0) for lang in self.languages]
        lang_index = (array_position(lit(self.languages), col("lang")) - 1).cast("int")
        frequency = col("n") / lit(totals)[lang_index]
        # Use a tenth of one occurrence in the largest language, so every observed frequency exceeds the floor.
        floor = 0.1 / max(totals)
        return self.counts.filter(col("size") == size).select(
            "feature",
            lang_index.alias("language"),
            frequency.alias("frequency"),
            log(frequency / floor).alias("gain"),
        )

    def _gains(self, size: int, features: DataFrame) -> DataFrame:
        """Return the ``gains`` array for each model ``feature`` of this size that appears in ``features``."""
        gains = self.by_language(
            lambda i: F.max(when(col("language") == i, col("gain")).otherwise(0.0))
        )
        return (
            self._entries(size)
            .join(features, "feature", "left_semi")
            .groupBy("feature")
            .agg(gains)
        )

    def common_words(self) -> pa.Table:
        """Collect each word (``feature``) that is frequent in any language, with its ``gains`` for all languages."""
        # Frequencies sum to 1 per language, so this threshold limits the result to max_entries gain values.
        min_frequency = len(self.languages) ** 2 / self.max_entries
        return self._gains(
            _WHOLE_WORD,
            self._entries(_WHOLE_WORD).filter(col("frequency") >= min_frequency),
        ).toArrow()

    def word_scores(self, words: DataFrame) -> DataFrame:
        """Return the ``gain`` per ``language`` for every vocabulary ``word`` and any out-of-vocabulary ``words``.

        Input words must be lower case. An out-of-vocabulary word is scored at the largest n-gram size with
        any match. Zero gains are omitted.
        """
        vocab_scores = self._entries(_WHOLE_WORD).select(
            col("feature").alias("word"), "language", "gain"
        )
        scores = [vocab_scores]
        unscored = words.select("word").distinct()
        for size in sorted(
            {size for _, size in self.totals} - {_WHOLE_WORD}, reverse=True
        ):
            unscored = materialize(
                unscored.join(scores[-1].select("word"), "word", "left_anti")
            )
            if unscored.isEmpty():
                break
            ngrams = materialize(
                unscored.mapInArrow(
                    partial(_explode_ngrams, size=size), "word string, feature string"
                )
            )
            matched_ngrams = ngrams.join(
                self._gains(size, ngrams.select("feature").distinct()), "feature"
            )
            mean_gains = matched_ngrams.groupBy("word").agg(
                self.by_language(lambda i: avg(col("gains")[i]))
            )
            scored = mean_gains.select(
                "word", posexplode("gains").alias("language", "gain")
            )
            scores.append(materialize(scored.filter(col("gain") > 0)))
        return reduce(DataFrame.union, scores)


def _explode_ngrams(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams, word_indices = _extract_char_ngrams(batch["word"], size)
        yield pa.record_batch(
            {
                "word": batch["word"].take(word_indices),
                "feature": ngrams.cast(pa.string()),
            }
        )


def _score_common_words(
    texts: pa.Array, common_words: pa.Array, gains: np.ndarray
) -> pa.StructArray:
    """Sum the ``gains`` of each text's common words and return the remaining words as ``other_words``."""
    words = find_words(pc.utf8_lower(texts), _WORD_CHAR_PATTERN)
    distinct_words, word_ids = words.distinct()
    vocab_indices = (
        pc.index_in(distinct_words, common_words).fill_null(-1).to_numpy()[word_ids]
    )
    totals = np.column_stack(
        [words.totals(np.append(gain, 0.0)[vocab_indices]) for gain in gains.T]
    )
    unmatched = np.flatnonzero(vocab_indices < 0)
    return to_struct_array(
        n_words=words.counts,
        has_letter=pc.match_substring_regex(texts, r"\p{L}"),
        gains=pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * gains.shape[1], totals.ravel()
        ),
        other_words=pa.ListArray.from_arrays(
            np.searchsorted(unmatched, words.bounds),
            distinct_words.take(word_ids[unmatched]),
        ),
    )


@stored
def _document_gains(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``n_words`` and total ``gains`` for each ``document`` that contains a letter."""
    spark = docs.sparkSession
    common_words = model.common_words()
    gains = (
        pc.list_flatten(common_words["gains"])
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    broadcast_vocab = broadcast_model(
        spark, (common_words["feature"].combine_chunks().cast(pa.large_string()), gains)
    )
    score_udf = text_udf(
        spark,
        lambda texts: _score_common_words(texts, *broadcast_vocab.value),
        _PARTIAL_SCORES_SCHEMA,
    )
    scored = with_column_once(
        docs.select(document_key().alias("document"), "text"),
        "found",
        score_udf(sanitized_text()),
    )
    partial_scores = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "document", "found.*")
    )

    rare_words = partial_scores.select("row", explode("other_words").alias("word"))
    gain_sums = model.by_language(
        lambda i: F.sum(when(col("language") == i, col("gain")))
    )
    rare_word_scores = (
        rare_words.join(model.word_scores(rare_words), "word")
        .groupBy("row")
        .agg(gain_sums.alias("others"))
    )
    total_gains = model.by_language(
        lambda i: F.round(col("gains")[i] + coalesce(col("others")[i], lit(0.0)), 9)
    )
    doc_scores = (
        partial_scores.filter("has_letter")
        .join(rare_word_scores, "row", "left")
        .select("document", "n_words", total_gains)
    )
    return doc_scores.dropDuplicates(["document"])


def fit_language_model(
    labelled: DataFrame, max_gram: int = 5, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model by counting words and n-grams in all rows with a non-null ``lang``, including duplicate rows.

    Words are lower-cased runs of letters and marks. The model keeps every feature, however rare.
    ``max_entries`` limits the size of the broadcast part, so it affects performance only.
    """
    counts = _feature_counts(labelled, max_gram)
    totals = counts.groupBy("lang", "size").agg(F.sum("n")).collect()
    return LanguageModel(
        counts, {(lang, size): total for lang, size, total in totals}, max_entries
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language, ``lang_pred``, and its softmax confidence ``score`` from 0 to 1.

    Ties, such as for a script not seen in training, resolve to the first language in code-point order.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def build_columns(annotation: Column) -> dict[str, Column]:
        gains = annotation["gains"]
        max_gain = array_max(annotation["gains"])
        prediction = get(
            lit(model.languages), (array_position(gains, max_gain) - 1).cast("int")
        )
        # Words in a text are highly correlated, so scale the gains down by the square root of the word count.
        temperature = sqrt(greatest(annotation["n_words"], lit(1)))
        exp_sum = aggregate(
            gains,
            lit(0.0),
            lambda acc, gain: acc + exp((gain - max_gain) / temperature),
        )
        return {
            "lang_pred": coalesce(prediction, lit(UNDETERMINED)),
            "score": coalesce(1 / exp_sum, lit(0.0)),
        }

    return join_annotations(docs, _document_gains(docs, model), build_columns)
