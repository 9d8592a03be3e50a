"""Dense toxicity features. Word-level features are computed once per distinct word in a block."""

import re
import string
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorwatch.llm.arrays import Words, block_bounds, blocks, release_memory

# Common English insults and swear words. Other languages are covered by the learned lexicon.
INSULTS = """
    clown coward creep cretin disgusting dumb dumbass fool freak garbage hate idiot idiots imbecile
    jerk liar loser losers moron morons pathetic pig scum stupid trash ugly useless vermin worthless
""".split()
PROFANITY = """
    arse asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# Map leetspeak characters back to letters and strip the separators used to obfuscate words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi", "*._-")

STEM_LENGTHS = (4, 5, 6, 7)
MAX_EVIDENCE = 3
TYPICAL_WORD_COUNT = 200
STRONG_WEIGHT = 0.8
BURST_WORDS = 100

_LEXICAL_FEATURES = ("insult", "profanity", "learned", "strong", "second_person")
_STYLE_FEATURES = ("capitals", "exclamation", "punctuation", "obfuscation")
FEATURES = (
    "words",
    *(f"{name}_rate" for name in _LEXICAL_FEATURES + _STYLE_FEATURES),
    "abuse",
    "abuse_rate",
    "sure_abuse_rate",
    "worst_word",
    "abuse_variety",
    "abuse_burst",
    "second_person_proximity",
)

_BLOCK_BYTES = 4 << 20
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_TRIPLE_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[013457@$!*]|[013457]\pL|^\pL[._-]\pL[._-]\pL|{_TRIPLE_LETTER_PATTERN}"
)


def term_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each `text` into one row per `term` (a hashed word or prefix) with its `evidence`.

    Evidence is the term frequency, capped at `MAX_EVIDENCE`. It is scaled down for long texts,
    which contain many words by chance.
    """
    for block in blocks(batches):
        words = Words.of(block["text"])
        encoded = words.spelled().dictionary_encode()
        term_hashes, codes = (
            _hash_terms(_normalise_words(encoded.dictionary)[0]).T.copy(),
            encoded.indices.to_numpy(),
        )
        hashes_per_text = (
            term_hashes[codes[start:end]] for start, end in pairwise(words.offsets)
        )
        unique_terms, counts = zip(
            *(
                np.unique(hashes[hashes != 0], return_counts=True)
                for hashes in hashes_per_text
            )
        )
        row_indices = np.repeat(np.arange(len(block)), list(map(len, unique_terms)))
        evidence = (
            np.concatenate(counts)
            / np.maximum(words.counts / TYPICAL_WORD_COUNT, 1)[row_indices]
        )
        yield (
            block.drop_columns("text")
            .take(row_indices)
            .append_column("term", pa.array(np.concatenate(unique_terms)))
            .append_column("evidence", pa.array(np.minimum(evidence, MAX_EVIDENCE)))
        )
    release_memory()


def dense_features(texts: pa.Array, lexicon: Mapping[int, float]) -> pa.Array:
    """Compute `FEATURES` for each full text. `lexicon` maps learned terms to weights in [0, 1]."""
    block_features = [
        _compute_text_features(texts[bounds], lexicon)
        for bounds in block_bounds(texts, _BLOCK_BYTES)
    ]
    release_memory()
    values = np.concatenate([np.zeros(0), *map(np.ravel, block_features)])
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * len(FEATURES), values)


def _normalise_words(raw_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return lowercased, punctuation-trimmed, deobfuscated words and an obfuscation mask."""
    words = pc.utf8_lower(pc.utf8_trim(raw_words, _EDGE_PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(LOOKALIKES))
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_obfuscated, pa.array(deobfuscated, pa.string())),
        is_obfuscated,
    )


def _hash_terms(words: pa.Array) -> np.ndarray:
    """Return a hash matrix: one row for full words, then one per stem length, with 0 if absent."""
    hashes = np.zeros((1 + len(STEM_LENGTHS), len(words)), np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    hashes[0, lengths > 0] = Words.of(words).hashes()
    for row, stem_length in enumerate(STEM_LENGTHS, 1):
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths >= stem_length), 0, stem_length
        )
        hashes[row, lengths >= stem_length] = ~Words.of(stems).hashes()
    return hashes.view(np.int64)


def _compute_word_features(
    raw_words: pa.Array, lexicon: Mapping[int, float]
) -> dict[str, np.ndarray]:
    words, is_obfuscated = _normalise_words(raw_words)
    term_hashes = _hash_terms(words)
    lexicon_indices = pc.index_in(
        term_hashes.ravel(), pa.array(list(lexicon), pa.int64())
    ).fill_null(-1)
    learned_weights = (
        np.array([*lexicon.values(), 0.0])[lexicon_indices]
        .reshape(term_hashes.shape)
        .max(axis=0)
    )
    features = {
        "insult": pc.is_in(words, pa.array(INSULTS)),
        "profanity": pc.is_in(words, pa.array(PROFANITY)),
        "learned": learned_weights,
        "strong": learned_weights >= STRONG_WEIGHT,
        "second_person": pc.is_in(words, pa.array(SECOND_PERSON)),
        "capitals": pc.and_(
            pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(words), 1)
        ),
        "exclamation": pc.count_substring(raw_words, "!"),
        "punctuation": pc.count_substring_regex(raw_words, "[[:punct:]]"),
        "obfuscation": is_obfuscated,
    }
    return {
        name: np.asarray(values).astype(np.float32) for name, values in features.items()
    }


def _compute_text_features(texts: pa.Array, lexicon: Mapping[int, float]) -> np.ndarray:
    words = Words.of(texts)
    encoded = words.spelled().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    word_features = _compute_word_features(encoded.dictionary, lexicon)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    lengths = np.maximum(words.counts, 1)

    def sum_by_text(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(ids, values, minlength=len(texts))

    def max_by_text(hit_values: np.ndarray) -> np.ndarray:
        np.maximum.at(maxima := np.zeros(len(texts)), text_ids[hits], hit_values)
        return maxima

    severity = np.maximum.reduce(
        [word_features[name] for name in ("insult", "profanity", "learned")]
    )
    hits = np.flatnonzero(severity[codes])
    weights = severity[codes[hits]].astype(np.float64)
    text_ends = words.offsets[text_ids[hits] + 1]

    cumulative_weights = np.concatenate([[0], np.cumsum(weights)])
    burst_ends = np.searchsorted(hits, np.minimum(hits + BURST_WORDS, text_ends))
    _, unique_indices = np.unique(
        text_ids[hits] * len(severity) + codes[hits], return_index=True
    )
    pronoun_positions = np.concatenate(
        [[-1], np.flatnonzero(word_features["second_person"][codes]), [len(codes)]]
    )
    prev_pronoun = pronoun_positions[np.searchsorted(pronoun_positions, hits) - 1]
    next_pronoun = pronoun_positions[np.searchsorted(pronoun_positions, hits, "right")]
    proximity = np.maximum(
        (prev_pronoun >= words.offsets[text_ids[hits]]) / (hits - prev_pronoun),
        (next_pronoun < text_ends) / (next_pronoun - hits),
    )
    abuse = sum_by_text(text_ids[hits], weights)
    return np.column_stack(
        [
            words.counts,
            *(
                sum_by_text(text_ids, word_features[name][codes]) / lengths
                for name in _LEXICAL_FEATURES + _STYLE_FEATURES
            ),
            abuse,
            abuse / lengths,
            sum_by_text(text_ids[hits], weights**3)
            / (lengths + TYPICAL_WORD_COUNT / 10),
            max_by_text(weights),
            sum_by_text(text_ids[hits[unique_indices]], weights[unique_indices]),
            max_by_text(cumulative_weights[burst_ends] - cumulative_weights[:-1]),
            max_by_text(weights * proximity),
        ]
    )
