"""Dense text features for toxicity classification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from cinefold.llm.tasks import to_list_array, make_text_udf
from cinefold.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    make_byte_table,
    range_ids,
    utf8_bytes,
)

# Common insults, profanity and threats in English, German, French and Spanish.
SEED_LEXICONS = {
    "insult": """idiot idiots idiotic stupid moron morons dumb fool fools loser losers pathetic
        worthless scum trash garbage disgusting clown imbecile jerk creep freak ugly filthy
        dumm dummkopf trottel depp abschaum crétin abruti débile ordure idiota estúpido imbécil
        tonto basura""",
    "profanity": """fuck fucking fucker shit bullshit bitch asshole bastard damn crap piss cunt
        scheiße arschloch wichser merde putain connard salope mierda puta cabrón gilipollas""",
    "threat": "kill murder stab strangle shoot punch hate umbringen töten tuer crève matar muérete",
}

# Second-person pronouns in the same languages, excluding any that are articles in one of the others.
SECOND_PERSON = (
    "you your yours yourself u ur dich dir dein euch tu toi vous tú usted ustedes"
)

# Minimum toxic rate for each tier of the learned lexicon. A word's toxic rate is the smoothed
# fraction of the documents containing it that are toxic.
TIERS = (0.3, 0.4, 0.55, 0.8)

# Text length is excluded because the trees would overfit to the lengths of the labelled texts.
FEATURES = (
    *(f"{name}_density" for name in SEED_LEXICONS),
    *(f"learned_{tier}_density" for tier in TIERS),
    "abuse_density",
    "abuse_variety",
    "abuse_peak",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_density",
    "punctuation_rate",
    "obfuscation_density",
)

# Toxic rates are reweighted to a 10% toxic prior and smoothed with four extra clean documents.
_CLEAN_PER_TOXIC = 9
_CLEAN_PSEUDOCOUNT = 4

# A word is abusive if it is in a seed lexicon or reaches this learned tier, which requires at least
# three toxic documents.
_ABUSE_TIER = 2

_PEAK_WORDS = 100

# Symbols and digits used as substitutes for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"@$013457", b"asoieast")
_OBFUSCATION_PATTERN = r"\pL[0-9@$*]+\pL|^[0-9@$]\pL{3}|\pL\$|\pL\*\*"
_ALPHABET = make_byte_table(
    "".join(set(NOT_ALPHANUMERIC) - set("@$*")), lower_case=False
)
_EDGE_PUNCTUATION = "*¡¿«»‘’‚“”„…–—"

_UNSEEN = 2


@dataclass(frozen=True)
class Lexicon:
    """Words learned from labelled texts, with the number of ``TIERS`` thresholds each one meets.

    Rows 0 and 1 of ``tiers`` are leave-one-out values that exclude one clean or one toxic document
    containing the word, respectively. They are used for training texts to prevent target leakage
    from words that only that text contributed. The last row is used for unseen texts.
    """

    words: pa.Array
    tiers: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, max_words: int) -> Lexicon:
        """Learn the ``max_words`` words most predictive of label 1 from ``(text, label)`` rows."""
        count_exprs = [
            F.sum("label").alias("toxic"),
            F.sum(1 - col("label")).alias("clean"),
        ]
        toxic_total, clean_total = examples.agg(*count_exprs).first()
        clean_weight = _CLEAN_PER_TOXIC * (toxic_total or 0) / (clean_total or 1)

        def toxic_rate(toxic, clean):
            return toxic / (toxic + clean * clean_weight + _CLEAN_PSEUDOCOUNT)

        word = explode(make_text_udf(_distinct_terms, "array<string>")("text")).alias(
            "word"
        )
        word_counts = examples.select(word, "label").groupBy("word").agg(*count_exprs)
        word_rate = toxic_rate(col("toxic"), col("clean"))
        candidates = word_counts.where(
            toxic_rate(col("toxic"), expr("greatest(clean - 1, 0)")) >= TIERS[0]
        )
        top_words = (
            candidates.orderBy(word_rate.desc(), "word").limit(max_words).toArrow()
        )
        toxic = top_words["toxic"].to_numpy()
        clean = top_words["clean"].to_numpy()
        rates = [
            toxic_rate(toxic, (clean - 1).clip(0)),
            toxic_rate(toxic - 1, clean),
            toxic_rate(toxic, clean),
        ]
        return cls(
            top_words["word"].combine_chunks(), np.searchsorted(TIERS, rates, "right")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        words, tiers = spark.read.parquet(path).first()
        return cls(pa.array(words, pa.string()), np.array(tiers, np.int64))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.words.to_pylist(), self.tiers.tolist())
        df = spark.createDataFrame(
            [row], "words array<string>, tiers array<array<int>>"
        )
        df.coalesce(1).write.parquet(path)


def toxicity_features(
    text: Column | str, lexicon: Lexicon, label: Column | None = None
) -> Column:
    """Compute the ``FEATURES`` of a text. Pass ``label`` only for the lexicon's training texts."""
    tier_row = lit(_UNSEEN) if label is None else label.cast("int")
    return make_text_udf(partial(_compute_features, lexicon=lexicon), "array<double>")(
        text, tier_row
    )


def _terms(vocab: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated."""
    lowered = pc.utf8_lower(pc.utf8_trim(vocab, _EDGE_PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(lowered, _OBFUSCATION_PATTERN)
    data, offsets = utf8_bytes(lowered)
    translated = pa.py_buffer(data.tobytes().translate(_LEETSPEAK_TABLE))
    deobfuscated = pa.StringArray.from_buffers(
        len(lowered), pa.py_buffer(offsets), translated
    )
    return pc.if_else(is_obfuscated, deobfuscated, lowered), is_obfuscated


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, _ALPHABET)
    vocab, vocab_idx = words.vocabulary()
    terms = _terms(vocab)[0].dictionary_encode()
    text_idx, term_idx = _distinct_pairs(
        range_ids(words.counts), terms.indices.to_numpy()[vocab_idx]
    )
    return to_list_array(terms.dictionary.take(term_idx), text_idx, len(texts))


def _distinct_pairs(
    texts: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(texts << 32 | terms)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _compute_features(texts: pa.Array, views: pa.Array, lexicon: Lexicon) -> pa.Array:
    words = Words.of(texts, _ALPHABET)
    vocab, vocab_idx = words.vocabulary()
    terms, is_obfuscated = _terms(vocab)
    text_idx = range_ids(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def find_positions(vocab_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[vocab_idx])

    def find_terms(word_list: str) -> np.ndarray:
        return find_positions(pc.is_in(terms, pa.array(word_list.split())))

    def density(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[positions], minlength=len(texts)) / word_counts

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_idx[positions], values)
        return maxima

    vocab_to_lexicon = pc.index_in(terms, lexicon.words)
    learned_hits = find_positions(vocab_to_lexicon.is_valid())
    lexicon_idx = vocab_to_lexicon.fill_null(0).to_numpy()[vocab_idx[learned_hits]]
    tiers = lexicon.tiers[views.to_numpy()[text_idx[learned_hits]], lexicon_idx]
    seed_hits = list(map(find_terms, SEED_LEXICONS.values()))
    pronoun_hits = find_terms(SECOND_PERSON)
    abuse_hits = np.unique(
        np.concatenate([*seed_hits, learned_hits[tiers >= _ABUSE_TIER]])
    )
    window_ends = np.minimum(
        abuse_hits + _PEAK_WORDS, words.bounds[text_idx[abuse_hits] + 1]
    )
    is_all_caps = pc.and_(pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 2))

    columns = [
        *map(density, seed_hits),
        *(density(learned_hits[tiers > tier_idx]) for tier_idx in range(len(TIERS))),
        density(abuse_hits),
        np.bincount(
            _distinct_pairs(text_idx[abuse_hits], vocab_idx[abuse_hits])[0],
            minlength=len(texts),
        ),
        max_per_text(
            abuse_hits,
            np.searchsorted(abuse_hits, window_ends) - np.arange(len(abuse_hits)),
        ),
        density(pronoun_hits),
        max_per_text(abuse_hits, _inverse_distance(abuse_hits, pronoun_hits, text_idx)),
        _byte_rate(texts, bytes(range(ord("A"), ord("Z") + 1))),
        density(find_positions(is_all_caps)),
        _byte_rate(texts, b"!?"),
        density(find_positions(is_obfuscated)),
    ]
    row_indices = np.repeat(np.arange(len(texts)), len(FEATURES))
    return to_list_array(
        pa.array(np.column_stack(columns).ravel()), row_indices, len(texts)
    )


def _inverse_distance(
    positions: np.ndarray, targets: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in its text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbours = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    in_same_text = text_idx[neighbours] == text_idx[positions]
    return (in_same_text / np.maximum(np.abs(neighbours - positions), 1)).max(axis=0)


def _byte_rate(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    hits = np.flatnonzero(np.frombuffer(mask, np.bool_))
    return np.diff(np.searchsorted(hits, offsets)) / np.maximum(np.diff(offsets), 1)
