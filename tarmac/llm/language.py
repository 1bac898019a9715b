"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One linear classifier per bit scores a text's hashed character
n-grams, and the prediction is the language whose codeword has the lowest loss on those margins.
Each bit is weighted by its per-language accuracy during training (Escalera, Pujol and Radeva, "On
the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

import math
import unicodedata
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import to_code_points
from tarmac.llm.columns import text_or_empty, with_struct_fields
from tarmac.llm.sampling import bounded_sample

UNDETERMINED = "und"

_BUCKET_BITS = 16
_LONGEST_NGRAM = 4
_WINDOW_SIZE = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_COST, _EPOCHS = 4.0, 4
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    `codes` and `bit_weights` have shape (languages, bits); `classifiers` has shape
    (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def fits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a score per language. Scores sum to 1 and decrease with the codeword's loss."""
        losses = np.exp(
            -self.codes * _compute_margins(self.classifiers, ngrams).clip(-20, 20)
        )
        scores = (self.bit_weights * losses).sum(axis=1) ** -4
        return scores / scores.sum()


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 2000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on up to `max_rows` labelled documents, sampled roughly evenly across languages.

    Each document yields two examples, its full text and a short excerpt, so the classifiers also
    handle short texts. Rows with no label or no letters are ignored; duplicates are not removed.
    With no examples, the model has no languages. A few hundred rows per language are enough.
    """

    @F.arrow_udf("array<array<int>>")
    def build_examples(texts: pa.Array) -> pa.Array:
        extractor = _NgramExtractor()
        pairs = (
            (text, _sample_excerpt(text)) for text in (value.as_py() for value in texts)
        )
        ngrams = [
            [extractor.ngrams(text).astype(np.int32) for text in pair] for pair in pairs
        ]
        return pa.array(ngrams, pa.list_(pa.list_(pa.int32())))

    labelled_df = docs.filter(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"),
        F.col(label_column).cast("string").alias("label"),
        build_examples(text_or_empty(text_column)).alias("examples"),
    )
    sample = bounded_sample(
        labelled_df, max_rows, ["id"], seed, stratum="label"
    ).toArrow()
    examples = [
        (label, ngrams.values.to_numpy())
        for label, pair in zip(sample["label"].to_pylist(), sample["examples"])
        for ngrams in pair.values
        if len(ngrams)
    ]
    return _train(
        [label for label, _ in examples], [ngrams for _, ngrams in examples], seed
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `lang_pred`, `score` (0 to 1) and `ambiguous`, based only on each full text.

    A prediction is ambiguous if the top two scores differ by less than `min_lead`; ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the result
    is `und` with score 0, marked ambiguous. Preserves all rows, including duplicates, and does not
    shuffle.
    """
    return with_struct_fields(
        docs, _predict_languages(text_or_empty(text_column), model, min_lead)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows unambiguously identified as one of `languages` (default: any), unchanged.

    If the model has no languages, fall back to keeping every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    prediction = _predict_languages(text_or_empty(text_column), model, min_lead)
    return docs.filter(
        ~prediction.ambiguous & prediction.lang_pred.isin(*languages or model.languages)
    )


def _predict_languages(texts: Column, model: LanguageModel, min_lead: float) -> Column:
    def predict(ngrams: np.ndarray) -> tuple[str, float, bool]:
        if not len(ngrams) or not model.languages:
            return UNDETERMINED, 0.0, True
        scores = model.fits(ngrams).tolist()
        best, runner_up, *_ = sorted([*scores, 0.0], reverse=True)
        return model.languages[scores.index(best)], best, best - runner_up < min_lead

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        extractor = _NgramExtractor()
        return pa.array(
            [predict(extractor.ngrams(text.as_py())) for text in texts],
            _PREDICTION_TYPE,
        )

    return predict_batch(texts)


def generate_codewords(num_classes: int, seed: int = 0) -> np.ndarray:
    """Generate a +1/-1 code matrix whose rows have large pairwise Hamming distances.

    For few classes, use an exhaustive code with one bit per binary partition. Otherwise, pick the
    best of many random codes with balanced bits and a length logarithmic in `num_classes`.
    """
    if num_classes <= _MAX_EXHAUSTIVE_LANGUAGES:
        bitmasks = np.arange(1, 2 ** max(num_classes - 1, 1))
        return 2.0 * (bitmasks >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_codes = np.tile(
        2.0 * (np.arange(num_classes) % 2) - 1,
        (math.ceil(10 * math.log2(num_classes)), 1),
    ).T
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(num_classes, 1)].max(),
    )


class _NgramExtractor:
    """Extracts the set of hashed letter n-grams in a text, ignoring case and frequency."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.uint32)

    def ngrams(self, text: str) -> np.ndarray:
        present = np.zeros(2**_BUCKET_BITS, bool)
        if any(map(str.isalpha, text)):
            text = f" {text} "
            for start in range(0, len(text), _WINDOW_SIZE):
                letters = self._letters(
                    text[start : start + _WINDOW_SIZE + _LONGEST_NGRAM]
                )
                hashes = np.ones(len(letters) + 1, np.uint32)
                for offset in range(_LONGEST_NGRAM):
                    hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
                    present[(hashes >> 32 - _BUCKET_BITS).astype(np.intp)] = True
        return np.flatnonzero(present)

    def _letters(self, text: str) -> np.ndarray:
        """Return lowercased letter and mark code points, collapsing other runs to one space."""
        code_points = to_code_points(text)
        folded = self._folded.take(code_points)
        if not folded.all():
            for code_point in np.unique(code_points[folded == 0]).tolist():
                is_letter = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = ord(
                    chr(code_point).lower()[0] if is_letter else " "
                )
            folded = self._folded.take(code_points)
        keep_mask = folded != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return folded[keep_mask]


def _sample_excerpt(text: str) -> str:
    """Return an excerpt of up to eight words, chosen deterministically from the text's hash."""
    text_hash = zlib.crc32(text.encode())
    start = text_hash // 8 % (len(text) + 1)
    words = text[start : start + 120].split()
    return " ".join(words[1 : 2 + text_hash % 8] or words)


def _compute_margins(classifiers: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return each classifier's margin on the L2-normalised binary n-gram vector."""
    unit_vector = np.full(len(ngrams), len(ngrams) ** -0.5, np.float32)
    return unit_vector @ classifiers.take(ngrams, axis=0)


def _train(labels: list[str], examples: list[np.ndarray], seed: int) -> LanguageModel:
    """Fit one linear SVM per bit by dual coordinate descent, vectorised across bits."""
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    codes = generate_codewords(len(languages), seed)
    classifiers = np.zeros((2**_BUCKET_BITS, codes.shape[1]), np.float32)
    duals = np.zeros((len(examples), codes.shape[1]))
    # Progressive validation: measure accuracy in the first epoch, while each example is unseen.
    correct_counts = np.ones(codes.shape)
    rng = np.random.default_rng(seed)
    ridge = 1 / (2 * _COST)
    for epoch in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            ngrams = examples[i]
            bits = codes[classes[i]]
            dual = duals[i]
            signed_margins = bits * _compute_margins(classifiers, ngrams)
            if epoch == 0:
                correct_counts[classes[i]] += signed_margins > 0
            step = np.maximum((1 - signed_margins - ridge * dual) / (1 + ridge), -dual)
            if step.any():
                dual += step
                classifiers[ngrams] += np.float32(step * bits / math.sqrt(len(ngrams)))
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), codes, classifiers, bit_weights)
