"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of 1 to 3 characters, most frequent first. Texts are
lowercased, and every non-letter character is treated as a word boundary. Each n-gram is encoded as
one integer with 21 bits per character, which also serves as the tie-breaker for equal counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.llm.word_hashes import iter_byte_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256
CHUNK_CHARS = 1 << 19

_SPACE = ord(" ")
_BITS_PER_CHARACTER = 21


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    padded, step = f" {text.lower()}  ", CHUNK_CHARS
    parts = [
        _count_chunk_ngrams(padded[i : i + step + 2])
        for i in range(0, len(padded) - 2, step)
    ]
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = np.hstack(parts)
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters of the chunk."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    bigrams = unigrams[:-2] << _BITS_PER_CHARACTER | unigrams[1:-1]
    trigrams = bigrams << _BITS_PER_CHARACTER | unigrams[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    ngrams = [
        unigrams[:-2][first_is_letter],
        bigrams[first_is_letter | second_is_letter],
        trigrams[second_is_letter],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles for a set of languages.

    ``ranks[g, l]`` is the rank of ``ngrams[g]`` in the profile of ``languages[l]``, or -1 if absent.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None, document_ngrams: int) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score.

        The score is 1 minus the normalized distance. Each n-gram contributes the difference between
        its two ranks, or the profile size if it is missing from the language profile.
        """
        ngrams, counts = ngram_counts(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_ngrams, self.size)]
        ]
        ngram_idx = np.searchsorted(self.ngrams, profile).clip(max=len(self.ngrams) - 1)
        ranks = self.ranks[ngram_idx]
        in_profile = (ranks >= 0) & (self.ngrams[ngram_idx] == profile)[:, None]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1.0 - distances[best] / (self.size * len(profile))

    def identify(
        self, text: Column | str = "text", document_ngrams: int = 300
    ) -> Column:
        """Return a struct column of ``lang`` and a ``score`` from 0 to 1, based on the full text.

        Null texts and texts with no letters get ``und`` and 0, as do all texts if no languages were
        fitted. Ties are broken by language name in ascending order.
        """
        broadcast_fields = SparkSession.active().sparkContext.broadcast(vars(self))

        @F.arrow_udf("struct<lang: string, score: double>")
        def language(texts: pa.Array) -> pa.Array:
            profiles = LanguageProfiles(**broadcast_fields.value)
            predictions = [
                profiles.closest(text.as_py(), document_ngrams) for text in texts
            ]
            return pa.array(
                predictions, pa.struct([("lang", pa.string()), ("score", pa.float64())])
            )

        return language(F.make_valid_utf8(text))


def fit_language_profiles(docs: DataFrame, size: int = 2000) -> LanguageProfiles:
    """Fit a profile of ``size`` n-grams per language from rows with non-null ``text`` and ``lang``.

    Duplicate rows are counted each time. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages, since the profiles are broadcast to every executor.
    """
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    max_rows = MAX_LANGUAGES * size
    top_ngrams = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, ngram long, count long"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
        .limit(max_rows + 1)
        .toArrow()
    )
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, ngram_idx = np.unique(top_ngrams["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_idx, language_idx] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def _count_ngrams_by_language(batches):
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for data, offsets in iter_byte_slices(texts):
                ngrams, counts = ngram_counts(
                    np.insert(data, offsets, _SPACE).tobytes().decode()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )
