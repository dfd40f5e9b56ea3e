"""Detect toxic spans and documents with a word-level linear-chain conditional random field (CRF).

``fit_span_tagger`` trains on passages with token labels. When only document labels are available,
``fit_toxicity_model`` derives weak token labels: a token is toxic if its document is toxic and it matches
a cue, a word or stem that occurs almost only in toxic documents. Scoring runs forward-backward over each
full text. The marginals identify toxic spans, and their mass and density determine the document score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    exp,
    explode,
    greatest,
    left,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logwarden.llm.crf import ForwardBackward, fit_linear_chain_crf, minimize
from logwarden.llm.documents import annotate, sanitized_text
from logwarden.llm.spans import (
    SpanHasher,
    find_words,
    to_list_array,
    lengths_to_parent_indices,
    is_utf8_start_byte,
    to_struct_array,
    text_bytes,
)
from logwarden.llm.tasks import broadcast_model, stored, text_udf
from logwarden.storage.scratch import scratch_scope

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# A stem is a proper prefix of a word.
_STEM_LENGTHS = range(4, 9)
_FEATURE_BITS = 20
# Reserved feature ids; hashed features start after these.
_BIAS, _NO_STEM, _NO_WORD_BEFORE, _NO_WORD_AFTER, _FIRST_HASHED = range(5)
_N_FEATURES = _FIRST_HASHED + 2**_FEATURE_BITS
_PASSAGE_WORDS = 24
# Minimum toxic-to-clean ratios of a cue's document frequency and term frequency, normalized by class size.
_MIN_PRESENCE_RATIO, _MIN_USE_RATIO = 4, 20
_CUE_ROUNDS = 4
_CUE_COUNT_COLUMNS = [
    f"{label}_{metric}"
    for metric in ("holders", "repeaters", "uses")
    for label in ("toxic", "clean")
]
_EVIDENCE_SCHEMA = "mass double, n_words long, toxic_spans array<struct<start: long, end: long, probability: double>>"


def _extract_features(
    vocab: pa.Array, word_indices: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature id matrices with a column per distinct word (bias, word, stems) and per token (neighbours)."""
    data, offsets = text_bytes(pc.utf8_lower(vocab))
    hasher = SpanHasher(data)
    char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    starts = offsets[:-1]
    ends = offsets[1:]
    char_starts = np.searchsorted(char_offsets, offsets[:-1])

    def hash_features(span_ends: np.ndarray, template: int) -> np.ndarray:
        return (hasher(starts, span_ends, template) >> 64 - _FEATURE_BITS).astype(
            np.int32
        ) + _FIRST_HASHED

    stem_ends = (
        char_offsets.take(char_starts + length, mode="clip") for length in _STEM_LENGTHS
    )
    stems = [
        np.where(stem_end < ends, hash_features(stem_end, 1), _NO_STEM)
        for stem_end in stem_ends
    ]
    prev_word = np.where(
        is_first, _NO_WORD_BEFORE, np.roll(hash_features(ends, 2).take(word_indices), 1)
    )
    next_word = np.where(
        np.roll(is_first, -1),
        _NO_WORD_AFTER,
        np.roll(hash_features(ends, 3).take(word_indices), -1),
    )
    return np.vstack(
        [np.full(len(ends), _BIAS, np.int32), hash_features(ends, 0), *stems]
    ), np.vstack([prev_word, next_word])


def _is_chain_start(parent_indices: np.ndarray) -> np.ndarray:
    return np.diff(parent_indices, prepend=-1) != 0


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. Feature hashing fixes its size at 8 MB."""

    weights: np.ndarray
    coupling: float

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``toxic_spans``, ``n_words`` and ``mass`` (the sum of squared marginals).

        Squaring prevents small marginals from accumulating over a long clean text.
        """
        words = find_words(texts, _WORD_CHAR_PATTERN)
        is_first = _is_chain_start(words.owner)
        vocab, word_indices = words.distinct()
        word_scores, context_scores = (
            self.weights.take(ids).sum(axis=0)
            for ids in _extract_features(vocab, word_indices, is_first)
        )
        potentials = word_scores.take(word_indices) + context_scores
        marginals = ForwardBackward.run(potentials, self.coupling, is_first).marginals()
        is_toxic = marginals > 0.5
        first, last = words.runs(is_toxic)
        start, end = words.character_spans(first, last)
        max_probs = np.maximum.reduceat(marginals, first).round(9)
        spans = to_list_array(
            to_struct_array(start=start, end=end, probability=max_probs),
            words.owner[first],
            len(texts),
        )
        return to_struct_array(
            mass=words.totals(marginals**2).round(9),
            n_words=words.counts,
            toxic_spans=spans,
        )

    def evidence(self, docs: DataFrame) -> Column:
        """Return a column expression that applies ``tag`` to the DataFrame's ``text`` column."""
        tagger_bc = broadcast_model(docs.sparkSession, self)
        return text_udf(
            docs.sparkSession,
            lambda texts: tagger_bc.value.tag(texts),
            _EVIDENCE_SCHEMA,
        )(sanitized_text())


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic calibration weights that map its output to a document score."""

    tagger: SpanTagger
    calibration: tuple[float, ...]


def _balanced_sample(df: DataFrame, is_toxic: Column, max_rows: int) -> DataFrame:
    """Sample up to half of ``max_rows`` from each class, deterministically by row hash."""
    row_hash = xxhash64(*df.columns)
    toxic, clean = (
        df.filter(in_class).orderBy(row_hash).limit(max_rows // 2)
        for in_class in (is_toxic, ~is_toxic)
    )
    return toxic.union(clean)


def fit_span_tagger(
    passages: DataFrame, max_passages: int = 16_000, l2: float = 0.3
) -> SpanTagger:
    """Fit the CRF on short passages, given as equal-length arrays of ``words`` and boolean ``tags``.

    Collects at most ``max_passages``, with half of that limit reserved for passages containing a toxic token.
    Passages with null or mismatched arrays are dropped. Null words are treated as empty and null tags as false.
    """
    valid_passages = passages.select("words", "tags").filter(
        array_size("words") == array_size("tags")
    )
    is_toxic = array_contains("tags", True).eqNullSafe(True)
    words, tags = (
        column.combine_chunks()
        for column in _balanced_sample(valid_passages, is_toxic, max_passages).toArrow()
    )
    is_first = _is_chain_start(
        lengths_to_parent_indices(words.value_lengths().to_numpy())
    )
    tokens = words.flatten().fill_null("").dictionary_encode()
    word_indices = tokens.indices.to_numpy()
    word_features, context_features = _extract_features(
        tokens.dictionary, word_indices, is_first
    )
    features = np.vstack([word_features[:, word_indices], context_features])
    token_labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return SpanTagger(
        *fit_linear_chain_crf(features, token_labels, is_first, _N_FEATURES, l2)
    )


def _candidate_cues(word: Column) -> list[Column]:
    """Return the word and its stems formatted as ``stem*``. A stem is null if the word is too short for it."""
    stems = (
        when(F.length(word) > length, left(word, lit(length)))
        for length in _STEM_LENGTHS
    )
    return [word, *(concat(stem, lit("*")) for stem in stems)]


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial per-class counts for each cue, as defined by ``_candidate_cues``.

    Counts documents containing the cue (``holders``), documents containing it more than once
    (``repeaters``), and total occurrences (``uses``).
    """
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        doc_indices = lengths_to_parent_indices(
            batch["words"].value_lengths().to_numpy()
        )
        is_toxic, word_lengths = batch["is_toxic"].to_numpy(
            zero_copy_only=False
        ), pc.utf8_length(words.dictionary)
        stems = (
            pc.if_else(
                pc.greater(word_lengths, length),
                pc.utf8_replace_slice(words.dictionary, length, 2**31, "*"),
                None,
            )
            for length in _STEM_LENGTHS
        )
        for cues in map(pc.dictionary_encode, [words.dictionary, *stems]):
            cue_indices = (
                cues.indices.fill_null(-1)
                .take(words.indices)
                .to_numpy()
                .astype(np.int64)
            )
            cue_doc_keys, term_freqs = np.unique(
                (cue_indices * len(batch) + doc_indices)[cue_indices >= 0],
                return_counts=True,
            )
            cue_indices, toxic_mask = (
                cue_doc_keys // len(batch),
                is_toxic[cue_doc_keys % len(batch)],
            )
            weights = [
                value * in_class
                for value in (1, term_freqs > 1, term_freqs)
                for in_class in (toxic_mask, ~toxic_mask)
            ]
            counts = [
                np.bincount(cue_indices, weight, len(cues.dictionary)).astype(np.int64)
                for weight in weights
            ]
            yield pa.record_batch(
                [cues.dictionary, *counts], names=["cue", *_CUE_COUNT_COLUMNS]
            )


def _select_discriminative_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select words and stems with a strong, statistically significant association with toxic documents."""
    is_toxic = col("is_toxic")
    class_counts = count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    n_toxic, n_clean, n_candidates = examples.agg(
        *class_counts, F.sum(when(is_toxic, size("words")))
    ).first()
    if not (n_clean and n_candidates):
        return []

    def compute_llr(metric: str) -> Column:
        """Compute the log-likelihood ratio of the per-class document counts against the class priors."""
        priors = {
            "toxic": n_toxic / (n_toxic + n_clean),
            "clean": n_clean / (n_toxic + n_clean),
        }
        counts = {label: col(f"{label}_{metric}") for label in priors}
        terms = (
            counts[label]
            * log(try_divide(counts[label], sum(counts.values()) * priors[label]))
            for label in priors
        )
        return sum(coalesce(term, lit(0)) for term in terms)

    # Correct for multiple testing: the more words toxic documents contain, the more are absent from clean ones by chance.
    log_likelihood_ratio = greatest(compute_llr("holders"), compute_llr("repeaters"))
    threshold = math.log(n_candidates)
    significant_cues = (
        examples.select("is_toxic", "words")
        .mapInArrow(
            _count_cues,
            f"cue string, {', '.join(f'{name} long' for name in _CUE_COUNT_COLUMNS)}",
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in _CUE_COUNT_COLUMNS))
        .filter(
            col("toxic_holders") * n_clean
            >= _MIN_PRESENCE_RATIO * col("clean_holders") * n_toxic
        )
        .filter(
            col("toxic_uses") * n_clean >= _MIN_USE_RATIO * col("clean_uses") * n_toxic
        )
        .filter(log_likelihood_ratio >= threshold)
    )
    return [
        row.cue
        for row in significant_cues.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(max_cues)
        .collect()
    ]


def _is_cue(word: Column, cues: list[str]) -> Column:
    return array_contains(
        array(*(cue.isin(cues) for cue in _candidate_cues(word))), True
    ).eqNullSafe(True)


def _mine_toxic_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Mine cues iteratively, excluding already matched toxic documents in each round to find rarer cues."""
    cues, remaining_examples = [], examples
    for _ in range(_CUE_ROUNDS):
        new_cues = _select_discriminative_cues(remaining_examples, max_cues - len(cues))
        if not new_cues:
            break
        cues += new_cues
        remaining_examples = examples.filter(
            ~(col("is_toxic") & exists("words", lambda word: _is_cue(word, cues)))
        )
    return cues


@stored
def _tagged_passages(examples: DataFrame, cues: list[str]) -> DataFrame:
    # Split the joined string, because each array slice would copy the entire document.
    pattern = rf"\S+(?: \S+){{0,{_PASSAGE_WORDS - 1}}}"
    passages = explode(
        regexp_extract_all(array_join("words", " "), lit(pattern), 0)
    ).alias("passage")
    return (
        examples.select("is_toxic", passages)
        .withColumn("words", split("passage", " "))
        .select(
            "words",
            transform(
                "words", lambda word: col("is_toxic") & _is_cue(word, cues)
            ).alias("tags"),
        )
    )


@stored
def _labelled_examples(
    docs: DataFrame, known: DataFrame, max_documents: int
) -> DataFrame:
    """Return deduplicated texts and their ``words`` for a balanced sample of the documents labelled in ``known``."""
    sampled_labels = broadcast(_balanced_sample(known, col("is_toxic"), max_documents))
    texts = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .select("text", "is_toxic")
    )
    return texts.distinct().withColumn(
        "words", regexp_extract_all(lower("text"), lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    )


def _calibration_features(evidence: Column) -> list[Column]:
    """Return an intercept and the log-scaled toxic mass, both in total and per 100 words."""
    mass = evidence["mass"]
    return [
        lit(1.0),
        log1p(mass),
        log1p(100 * mass / greatest(evidence["n_words"], lit(1))),
    ]


def _calibrate(
    examples: DataFrame, tagger: SpanTagger, toxic_prior: float, max_rows: int
) -> tuple[float, ...]:
    """Fit a logistic regression on the calibration features, reweighting the classes to their true priors."""
    features = annotate(
        examples,
        tagger.evidence(examples),
        lambda evidence: {"inputs": array(*_calibration_features(evidence))},
    )
    # Add one clean example with zero evidence so a model with no training data predicts clean.
    rows = sorted(
        [
            *features.select("is_toxic", "inputs").take(max_rows),
            (False, [1.0, 0.0, 0.0]),
        ]
    )
    is_toxic, x = map(np.array, zip(*rows, strict=True))
    sample_weights = (
        np.where(is_toxic, toxic_prior, 1 - toxic_prior)
        * len(rows)
        / np.bincount(is_toxic)[1 * is_toxic]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = x @ weights
        log_partition = np.logaddexp(0, logits)
        errors = sample_weights * (np.exp(logits - log_partition) - is_toxic)
        return (
            sample_weights @ (log_partition - is_toxic * logits)
            + weights @ weights / 20,
            errors @ x + weights / 10,
        )

    return tuple(minimize(loss_and_gradient, x.shape[1], max_steps=100).tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_cues: int = 5_000,
    max_passages: int = 16_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_documents`` ids (up to half per class), ``max_cues`` words and stems to label
    their tokens, and ``max_passages`` passages of up to 24 words. Label rows with nulls are ignored, and
    conflicting labels resolve to toxic. With no toxic examples, every document scores below 0.5.
    """
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("is_toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_toxic, n_labelled = doc_labels.agg(count_if("is_toxic"), count("*")).first()
    with scratch_scope(docs.sparkSession):
        examples = _labelled_examples(docs, doc_labels, max_documents)
        tagger = fit_span_tagger(
            _tagged_passages(examples, _mine_toxic_cues(examples, max_cues)),
            max_passages,
        )
        return ToxicityModel(
            tagger,
            _calibrate(examples, tagger, n_toxic / (n_labelled + 1), max_documents),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``toxic_spans`` columns.

    A span is a contiguous run of words with toxic probability above 0.5, given by its ``start``, ``end``
    and maximum ``probability``. Null texts and texts without words get no spans and the zero-evidence score.
    """

    def build_score_columns(evidence: Column) -> dict[str, Column]:
        logit = sum(
            weight * value
            for weight, value in zip(
                model.calibration, _calibration_features(evidence), strict=True
            )
        )
        score = F.round(1 / (1 + exp(-logit)), 9)
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "toxic_spans": evidence["toxic_spans"],
        }

    return annotate(docs, model.tagger.evidence(docs), build_score_columns)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("predicted") == 0).select("row.*")
