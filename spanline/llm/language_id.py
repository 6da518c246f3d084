"""Language identification by the lowest cross-entropy under a character model per language."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.llm.arrays import chunks, reduce_rows
from spanline.llm.frames import column, limit_arrow_batch_size, select_texts
from spanline.llm.kneser_ney import (
    ORDER,
    UNIFORM_ENTROPY,
    CharacterModel,
    build_character_codes,
    estimate_ngram_model,
    ngrams,
)
from spanline.llm.words import build_shingle_sets
from spanline.storage.scratch import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# One labelled text in this many is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLD = 8
_MIN_CALIBRATION_TEXTS = 5
_MINHASH_SHINGLE_WORDS = 5


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds.

    For a text of n characters the threshold is ``midpoint + slack / sqrt(n)``.
    """

    languages: list[str]
    models: list[CharacterModel]
    midpoints: np.ndarray
    slacks: np.ndarray
    codes: np.ndarray

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model and its scored character count."""
        total_bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for rows in chunks(texts):
            grams, offsets = ngrams(texts[rows], self.codes)
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            lengths[rows] = np.diff(offsets)
            for k, model in enumerate(self.models):
                total_bits[rows, k] = reduce_rows(
                    np.add, model.surprisal(unique_grams)[indices], offsets
                )
        return total_bits / np.maximum(lengths, 1)[:, None], lengths

    def _judge(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = self.entropies(texts)
        has_no_letters = lengths == 0
        rows = np.arange(len(texts))
        undetermined_index = len(self.languages)
        entropies = np.column_stack(
            [entropies, np.full(len(texts), np.finfo("f4").max)]
        )
        best = np.where(has_no_letters, undetermined_index, entropies.argmin(axis=1))
        min_entropy = entropies[rows, best]
        sqrt_length = np.sqrt(np.maximum(lengths, 1))
        threshold = (
            np.append(self.midpoints, np.inf)[best]
            + np.append(self.slacks, 0)[best] / sqrt_length
        )

        # Score "none of these languages" as an extra class whose entropy is the threshold.
        entropies[:, undetermined_index] = threshold
        weights = np.exp2(
            sqrt_length[:, None] * (entropies.min(axis=1, keepdims=True) - entropies)
        )
        is_known = best != undetermined_index
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": pa.array(
                np.where(is_known, weights[rows, best] / weights.sum(axis=1), 0.0)
            ),
            "entropy": pa.array(min_entropy, mask=~is_known),
            "rejected": pa.array(has_no_letters | (min_entropy > threshold)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``entropy`` and ``rejected``."""

        @F.arrow_udf("lang_pred string, score double, entropy double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            with np.errstate(invalid="ignore"):
                return self._judge(texts)

        return predict_language(_to_valid_utf8(text))

    def identify(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the prediction for every row, without a shuffle.

        ``lang_pred`` has the lowest ``entropy``, in bits per character of the whole text; ties go
        to the first language by name. ``score`` is its confidence, from 0 to 1, normalised over
        all languages plus a "none of these" class. A text above its language's threshold keeps
        the prediction and is marked ``rejected``.

        A text without letters, including null and empty, is ``und``, scores 0 and is rejected. If
        no language was learned, every other text is ``und`` too, but not rejected. Null ids and
        duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        texts = limit_arrow_batch_size(select_texts(docs, id_col, text_col))
        return texts.withColumn("found", self.predict(F.col("text"))).select(
            "doc_id", "found.*"
        )

    def drop_rejected(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Return the rows that ``identify`` does not reject, preserving all columns."""
        return limit_arrow_batch_size(docs).where(
            ~self.predict(column(text_col))["rejected"]
        )


def _count_ngrams(labelled: DataFrame, codes: np.ndarray) -> DataFrame:
    """Count 4-grams per language, both over all texts and excluding held-out texts (``trial``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.select(["lang", "held_out"]).to_pandas()
            for (lang, held_out), rows in labels.groupby(
                ["lang", "held_out"]
            ).indices.items():
                texts = batch["text"].take(rows)
                for chunk in chunks(texts):
                    gram_counts = pc.value_counts(
                        ngrams(texts[chunk], codes)[0].view(np.int64)
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(gram_counts)),
                            "held_out": pa.repeat(bool(held_out), len(gram_counts)),
                            "gram": gram_counts.field("values"),
                            "n": gram_counts.field("counts"),
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, held_out boolean, gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n_all"),
        F.expr("sum(n) FILTER (WHERE NOT held_out) AS n_trial"),
    )
    unpivot_expr = "stack(2, false, n_all, true, n_trial) AS (trial, n)"
    return stage(totals.selectExpr("lang", "gram", unpivot_expr).dropna(), "counts")


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Return each text's MinHash, which its duplicates and most near-duplicates share."""
    minhashes = np.zeros(len(texts), np.uint64)
    for rows in chunks(texts):
        minhashes[rows] = reduce_rows(
            np.minimum, *build_shingle_sets(texts[rows], _MINHASH_SHINGLE_WORDS)
        )
    return minhashes.view(np.int64)


def _calibrate_thresholds(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Set each threshold halfway between in-language and unseen-language cross-entropy.

    An unseen language is simulated by scoring the same texts under the best other model, and is
    assumed to have at least twice the in-language entropy. The slack allows for noise in short
    texts. All estimates use medians, which are robust to junk in the labelled data. Each cluster
    of near-duplicates contributes only its highest-entropy text, so that a large cluster cannot
    dominate the threshold.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, lengths = identifier.entropies(batch["text"])
            lang_indices = pc.index_in(
                batch["lang"], pa.array(identifier.languages)
            ).to_numpy()
            is_true_lang = lang_indices[:, None] == np.arange(len(identifier.languages))
            other_entropy = np.where(is_true_lang, UNIFORM_ENTROPY, entropies).min(
                axis=1
            )
            scores = {
                "own": entropies[is_true_lang],
                "rival": other_entropy,
                "n": lengths,
            }
            yield pa.record_batch(
                {
                    "language": lang_indices,
                    "family": _compute_minhashes(batch["text"]),
                    **scores,
                }
            )

    known_texts = held_out.where(F.col("lang").isin(identifier.languages))
    schema = "language int, family bigint, own double, rival double, n bigint"
    clusters = (
        known_texts.mapInArrow(score_batches, schema)
        .where("n > 0")
        .groupBy("language", "family")
    )
    representatives = clusters.agg(F.max(F.struct("own", "rival", "n")).alias("vote"))
    scored = stage(representatives.select("language", "vote.*"), "calibration")
    # Rounding lowers cardinality, so exact quantiles can partially aggregate before the shuffle.
    medians = scored.groupBy("language").agg(
        *(
            F.median(F.round(name, 2)).alias(f"usual_{name}")
            for name in ("own", "rival")
        )
    )
    by_language = scored.join(F.broadcast(medians), "language").groupBy(
        *medians.columns
    )
    median_deviation = F.median(
        F.round(F.abs(F.col("own") - F.col("usual_own")) * F.sqrt("n"), 1)
    )
    deviation_scale = NormalDist().inv_cdf(
        1 - false_rejection_rate
    ) / NormalDist().inv_cdf(0.75)
    midpoints = identifier.midpoints.copy()
    slacks = identifier.slacks.copy()
    for k, own_median, other_median, deviation, n_texts in by_language.agg(
        median_deviation, F.count("*")
    ).collect():
        if n_texts >= _MIN_CALIBRATION_TEXTS:
            midpoints[k], slacks[k] = (
                own_median + max(other_median, 2 * own_median)
            ) / 2, deviation_scale * deviation
    return midpoints, slacks


def train_identifier(
    docs: DataFrame,
    *,
    max_ngrams: int = 1_000_000,
    false_rejection: float = 1e-5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train on the full text of every row that has a label and at least one letter.

    Spark counts all n-grams. The models keep the ``max_ngrams`` most frequent, split evenly across
    languages, which bounds their size at about 50 bytes per n-gram; rarer n-grams back off to their
    suffixes. Thresholds are calibrated on an eighth of the texts, using trial models trained
    without those texts or their duplicates. ``false_rejection`` is the probability that noise
    alone pushes a text from the midpoint over the threshold. A language with too few texts to
    calibrate rejects nothing.
    """
    codes = build_character_codes()
    labelled = (
        limit_arrow_batch_size(docs)
        .select(
            column(lang_col).cast("string").alias("lang"),
            _to_valid_utf8(column(text_col)).alias("text"),
        )
        .dropna()
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLD)) == 0
    labelled = labelled.withColumn("held_out", is_held_out)
    counts = _count_ngrams(labelled, codes)
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    max_per_order = max_ngrams // (ORDER * max(len(languages), 1))
    entries = estimate_ngram_model(counts, ["lang", "trial"], max_per_order).toArrow()

    def build_models(trial: bool) -> list[CharacterModel]:
        model_entries = entries.filter(pc.field("trial") == trial)
        return [
            CharacterModel(model_entries.filter(pc.field("lang") == lang))
            for lang in languages
        ]

    no_thresholds = np.full(len(languages), np.inf), np.zeros(len(languages))
    trial_identifier = LanguageIdentifier(
        languages, build_models(trial=True), *no_thresholds, codes
    )
    midpoints, slacks = _calibrate_thresholds(
        trial_identifier, labelled.where("held_out"), false_rejection
    )
    return replace(
        trial_identifier,
        models=build_models(trial=False),
        midpoints=midpoints,
        slacks=slacks,
    )
