"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of the lowercased, space-padded
words. Each text is assigned the language whose profile has the smallest out-of-place distance to
the text's own profile.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
)

from macroloom.llm.arrays import find_equal_runs, concat_ranges, sum_by_key
from macroloom.llm.characters import (
    CharacterBuffer,
    iter_chunks,
    casefold_word_character,
)
from macroloom.llm.documents import select_texts
from macroloom.llm.packets import Batches
from macroloom.sources.parquet import ensure_parallelism

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_CODE_POINT_BITS = 21
# Unrelated languages that share a script score about 0.25, so no threshold needs to exceed this.
_MAX_SCORE_THRESHOLD = 0.35
_THRESHOLD_QUANTILE = 0.01
# Labelled texts score higher than unseen ones because the profiles were trained on them.
_THRESHOLD_MARGIN = 0.75
_SCORE_STEPS = 1000
_LENGTH_CLASSES = 34


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-grams in descending frequency order, plus the `labelled` training texts.

    Each n-gram is packed into an integer using 21 bits per code point.
    """

    grams: dict[str, list[int]]
    size: int
    labelled: DataFrame = field(compare=False, repr=False)


def learn_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the top `size` n-grams per language from rows with a non-null `lang`.

    Frequency ties are broken by length (shortest first), then by code point. Duplicate rows are
    counted each time. Only the profiles are collected to the driver. Raises ValueError if there
    are more than MAX_LANGUAGES profiles.
    """
    labelled = select_texts(docs.where(col("lang").isNotNull()), "lang")
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(sorted(profiles)), size, labelled)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    The score is 1 - distance / max_distance, where the out-of-place distance is at its maximum
    when every n-gram is missing from the profile. Ties are broken by language name. Texts that are
    null or have no letters get `und` and a score of 0, as do all texts if there are no profiles.
    Null and duplicate ids are preserved, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    prediction = _make_predictor(docs, profiles)("text").alias("guess")
    predictions = select_texts(docs, "doc_id").select("doc_id", prediction)
    return predictions.select("doc_id", "guess.lang_pred", "guess.score")


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Keep rows whose `identify_languages` score exceeds a threshold, preserving all columns.

    Short texts and large alphabets score low even in their own language, so thresholds are
    calibrated per language and length on the labelled texts. Set `min_score` to use one global
    threshold instead.

    Texts in unknown languages and random strings are dropped, as are texts that are null, have no
    letters or share no n-gram with any profile. Duplicate rows and null ids are preserved, a null
    `lang` is filled with the prediction, and empty input returns an empty DataFrame. If there are
    no profiles (e.g. the corpus is unlabelled), logs a warning and returns all rows unchanged.
    """
    if not profiles.grams:
        logger.warning(
            "no language was learned, so no document is filtered by language"
        )
        return docs
    # Wrap the UDF in a generator to block predicate pushdown, which would evaluate it twice.
    prediction = inline(array(_make_predictor(docs, profiles)("text")))
    predictions = ensure_parallelism(docs).select(struct("*").alias("row"), prediction)
    if min_score is None:
        predictions = predictions.join(
            broadcast(_compute_score_thresholds(profiles)),
            ["lang_pred", "length_class"],
        )
    else:
        predictions = predictions.withColumn("floor", lit(min_score))
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        predictions.where(col("score") > col("floor"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_score_thresholds(profiles: LanguageProfiles) -> DataFrame:
    """Compute the score threshold (`floor`) for each `lang_pred` and `length_class`.

    Each threshold is a low quantile of the training scores, scaled down by a safety margin.
    Labelled texts are split into excerpts of 1, 2, 4, ... characters so that long texts also provide
    samples for short lengths. Only one quantile per language and class is collected to the driver.
    """
    labelled = profiles.labelled.where(col("text") != "")
    excerpts = """explode(transform(sequence(0, int(log2(length(text)))),
                                    n -> substr(text, shiftleft(1, n), shiftleft(1, n)))) AS text"""
    # Round scores down to bound the number of distinct values the percentile aggregate buffers.
    low_quantile = (
        percentile(floor(col("score") * _SCORE_STEPS), _THRESHOLD_QUANTILE)
        / _SCORE_STEPS
    )
    quantiles = (
        labelled.selectExpr(excerpts)
        .select(inline(array(_make_predictor(labelled, profiles)("text"))))
        .where(col("score") > 0)
        .groupBy("lang_pred", "length_class")
        .agg(low_quantile)
    )
    calibrated = {lang: {} for lang in profiles.grams}
    for lang, length_class, score in quantiles.collect():
        calibrated[lang][length_class] = _THRESHOLD_MARGIN * score

    def get_threshold(lang: str, length_class: int) -> float:
        # A class may have few or no excerpts, so use the two nearest classes that have data.
        nearest = sorted(
            calibrated[lang], key=lambda other: (abs(other - length_class), other)
        )[:2]
        return min(
            [_MAX_SCORE_THRESHOLD, *(calibrated[lang][other] for other in nearest)]
        )

    schema = pa.schema(
        {"lang_pred": pa.string(), "length_class": pa.int32(), "floor": "float64"}
    )
    thresholds = [
        {
            "lang_pred": lang,
            "length_class": length_class,
            "floor": get_threshold(lang, length_class),
        }
        for lang in calibrated
        for length_class in range(_LENGTH_CLASSES)
    ]
    return labelled.sparkSession.createDataFrame(
        pa.Table.from_pylist(thresholds, schema)
    )


def _make_predictor(docs: DataFrame, profiles: LanguageProfiles):
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles.grams)
    profile_size = profiles.size

    @arrow_udf("lang_pred string, score double, length_class int")
    def predict_language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = np.array([*broadcast_profiles.value, UNDETERMINED], object)
        vocab = pd.Index(
            sorted(set().union(*broadcast_profiles.value.values())), dtype=np.int64
        )
        # The last column is for out-of-vocabulary n-grams, and the last row is for UNDETERMINED.
        ranks = np.full(
            (len(languages), len(vocab) + 1),
            2 * profile_size,
            np.min_scalar_type(2 * profile_size),
        )
        for row, ngrams in zip(ranks, broadcast_profiles.value.values()):
            row[vocab.get_indexer(ngrams)] = np.arange(len(ngrams))
        for column in columns:
            chunks = iter_chunks([pa.record_batch({"text": column})])
            results = [
                _find_nearest_profiles(
                    CharacterBuffer(chunk["text"]), vocab, ranks, profile_size
                )
                for chunk in chunks
            ]
            best_idx, *metrics = map(np.concatenate, zip(*results))
            fields = ["lang_pred", "score", "length_class"]
            yield pa.StructArray.from_arrays(
                [pa.array(languages[best_idx]), *metrics], fields
            )

    return predict_language


def _find_nearest_profiles(
    characters: CharacterBuffer, vocab: pd.Index, ranks: np.ndarray, profile_size: int
) -> tuple[np.ndarray, ...]:
    """Return each text's nearest profile (a row index into `ranks`), score and length class.

    The length class increases by one each time the number of distinct n-grams doubles.
    """
    n_texts = len(characters.offsets) - 1
    text_ids, ngrams, counts = _count_ngrams(characters, np.arange(n_texts))
    rarity = counts.max(initial=0) - counts
    order = np.lexsort((_downcast(rarity), _downcast(text_ids)))
    n_distinct = np.bincount(text_ids, minlength=n_texts)
    lengths = np.minimum(n_distinct, profile_size)
    top_idx = order[concat_ranges(np.cumsum(n_distinct) - n_distinct, lengths)]
    text_ranks = concat_ranges(0, lengths)
    text_ids, vocab_idx = text_ids[top_idx], vocab.get_indexer(ngrams[top_idx])
    distances = np.array(
        [
            np.bincount(
                text_ids,
                np.minimum(abs(row[vocab_idx] - text_ranks), profile_size),
                n_texts,
            )
            for row in ranks
        ]
    )
    is_letter = characters.translated(str.isalpha, bool)
    has_letter = np.logical_or.reduceat(is_letter, characters.offsets[:-1])
    score = 1 - distances.min(axis=0) / (profile_size * np.maximum(lengths, 1))
    best_idx = np.where(has_letter, distances.argmin(axis=0), -1)
    return best_idx, np.where(has_letter, score, 0.0), np.frexp(n_distinct)[1]


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        encoded_batch = pa.record_batch(
            {"label": labels.indices, "text": batch["text"]}
        )
        partial_counts = []
        for chunk in iter_chunks([encoded_batch]):
            chunk_labels, text_groups = np.unique(chunk["label"], return_inverse=True)
            ngram_groups, ngrams, counts = _count_ngrams(
                CharacterBuffer(chunk["text"]), text_groups
            )
            partial_counts.append((chunk_labels[ngram_groups], ngrams, counts))
        label_ids, ngrams, counts = map(np.concatenate, zip(*partial_counts))
        for label_id, lang in enumerate(labels.dictionary):
            lang_ngrams, totals = sum_by_key(
                ngrams[label_ids == label_id], counts[label_ids == label_id]
            )
            lang_column = pa.repeat(lang, len(lang_ngrams))
            yield pa.record_batch(
                {"lang": lang_column, "gram": lang_ngrams, "count": totals}
            )


def _count_ngrams(
    characters: CharacterBuffer, text_groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted (group, n-gram, count) arrays, given the group id of each text."""
    # Encode only the letters in this chunk to keep the keys narrow, which speeds up the sort.
    alphabet = sorted(
        {0, *(_normalize_letter(chr(code)) for code in characters.alphabet)}
    )
    symbol_ids = {code: i for i, code in enumerate(alphabet)}
    base = len(alphabet)
    key_dtype = (
        np.uint32 if (int(text_groups.max()) + 1) * base**3 < 2**32 else np.uint64
    )
    symbols = characters.translated(
        lambda character: symbol_ids[_normalize_letter(character)], key_dtype
    )
    space_id = symbol_ids[ord(" ")]

    group_offset = np.repeat(
        text_groups.astype(key_dtype) * base**3, np.diff(characters.offsets)
    )
    prev_symbols = np.roll(symbols, 1)
    is_letter = symbols != space_id
    bigrams = prev_symbols * base + symbols
    keys = np.concatenate(
        [
            (group_offset + symbols)[is_letter],
            (group_offset + bigrams)[is_letter | (prev_symbols != space_id)],
            (group_offset + bigrams * base + np.roll(symbols, -1))[is_letter],
        ]
    )
    keys.sort()
    starts, counts = find_equal_runs(keys)
    keys, ngrams = keys[starts], 0
    for position in range(3):
        keys, symbol = np.divmod(keys, base)
        ngrams = ngrams | (np.array(alphabet) << position * _CODE_POINT_BITS)[symbol]
    return keys.astype(np.intp), ngrams, counts


def _normalize_letter(character: str) -> int:
    is_number = character.isnumeric() and not character.isalpha()
    return not is_number and casefold_word_character(character) or ord(" ")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
