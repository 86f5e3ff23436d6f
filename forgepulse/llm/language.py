"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes from both ends and labels every position with a
probability for each language. A document's probabilities are the mean over
the positions of all its words. The state starts afresh with every word, so a
word's labels don't depend on its neighbours and are worked out once for each
distinct word.

Training runs on the driver in numpy, by backpropagation through time, on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import pickle
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.word_cache import WordCache, in_portions, in_small_batches, loaded

#: Longer runs of letters are read in pieces of this length.
LONGEST = 24
WORD = re.compile(r"[^\W\d_]{1,%d}" % LONGEST)
NO_LETTERS = r"\PL+"
#: Positions that the network reads at once; their states fit a core's own memory.
READ_AT_ONCE = 8192
UNKNOWN = "und"
PAD = 256


def _padded(words: list[str]) -> np.ndarray:
    """Bytes of words in rows, filled with PAD."""
    coded = [w.encode("utf-8", "replace") for w in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    rows = np.full((len(coded), int(lengths.max(initial=1))), PAD)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(coded), np.uint8)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Reader:
    """One direction of the network: a gated recurrent unit whose input is a byte.

    ``table`` holds the input's part of the update gate, reset gate and
    candidate for every byte; ``gates`` and ``candidate`` are the state's parts.
    """

    table: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray

    @staticmethod
    def fresh(width: int, random: np.random.Generator) -> Reader:
        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)

        return Reader(draw(PAD + 1, 3 * width) * 8, draw(width, 2 * width), draw(width, width))

    def read(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every position. Padding leaves the state as it is."""
        width = len(self.candidate)
        state, states = np.zeros((len(rows), width), np.float32), np.empty((*rows.shape, width), np.float32)
        for t in range(rows.shape[1]):
            given, real = self.table[rows[:, t]], (rows[:, t] != PAD)[:, None]
            both = _sigmoid(given[:, : 2 * width] + state @ self.gates)
            update, reset = both[:, :width] * real, both[:, width:]
            new = np.tanh(given[:, 2 * width :] + (reset * state) @ self.candidate)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            states[:, t] = state
        return states

    def learn(self, rows: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of table, gates and candidate, given those of all states."""
        width = len(self.candidate)
        slopes = [np.zeros_like(w) for w in (self.table, self.gates, self.candidate)]
        later = np.zeros((len(rows), width), np.float32)
        for t in reversed(range(rows.shape[1])):
            state, update, reset, new = kept[t]
            later = later + errors[:, t]
            to_new = later * update * (1 - new * new)
            to_mixed = to_new @ self.candidate.T
            to_update = later * (new - state) * update * (1 - update)
            to_reset = to_mixed * state * reset * (1 - reset)
            to_gates = np.concatenate([to_update, to_reset], axis=1)
            read = (rows[:, t] == np.arange(PAD + 1)[:, None]).astype(np.float32)
            slopes[0] += read @ np.concatenate([to_gates, to_new], axis=1)
            slopes[1] += state.T @ to_gates
            slopes[2] += (reset * state).T @ to_new
            later = later * (1 - update) + to_mixed * reset + to_gates @ self.gates.T
        return slopes


@dataclass
class LanguageModel:
    """Both readers and the layer that labels a position."""

    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray
    bias: np.ndarray

    def label(self, rows: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every position, and the states they come from."""
        ahead = self.forward.read(rows, keep and keep[0])
        back = self.backward.read(rows[:, ::-1], keep and keep[1])[:, ::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.output + self.bias
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), states

    def words(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Summed probabilities and number of positions of every run of letters, as one row of values."""
        parts = [w[i : i + LONGEST] for w in words for i in range(0, len(w) or 1, LONGEST)]
        out = np.zeros((len(parts), len(self.languages) + 1), np.float32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        order, start = np.argsort(lengths, kind="stable"), 0
        while start < len(parts):
            part = order[start : start + max(1, READ_AT_ONCE // max(1, lengths[order[start]]))]
            start += len(part)
            rows = _padded([parts[i] for i in part])
            real = rows != PAD
            out[part, :-1] = (self.label(rows)[0] * real[:, :, None]).sum(axis=1)
            out[part, -1] = real.sum(axis=1)
        firsts = np.cumsum([0, *(-(-(len(w) or 1) // LONGEST) for w in words[:-1])])
        return np.ones(len(words), np.int64), [np.add.reduceat(out, firsts)]


def train_language_model(
    words: list[str], languages: list[str], width: int = 16, steps: int = 200, batch: int = 256, rate: float = 0.01, seed: int = 5
) -> LanguageModel:
    """Fit the network to words with known languages, by Adam steps on random batches."""
    random = np.random.default_rng(seed)
    known, answers = np.unique(languages, return_inverse=True)
    model = LanguageModel(
        known.tolist(), Reader.fresh(width, random), Reader.fresh(width, random),
        (random.standard_normal((2 * width, len(known))) * 0.1).astype(np.float32), np.zeros(len(known), np.float32),
    )
    weights = [*(getattr(r, n) for r in (model.forward, model.backward) for n in ("table", "gates", "candidate")), model.output, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        drawn = random.integers(0, len(words), batch)
        rows = _padded([words[i] for i in drawn])
        keep: tuple[list, list] = ([], [])
        odds, states = model.label(rows, keep)
        real = (rows != PAD)[:, :, None]
        errors = (odds - np.eye(len(known), dtype=np.float32)[answers[drawn]][:, None, :]) * real / real.sum()
        to_states = errors @ model.output.T
        slopes = [
            *model.forward.learn(rows, keep[0], to_states[:, :, :width]),
            *model.backward.learn(rows[:, ::-1], keep[1], to_states[:, ::-1, width:]),
            np.einsum("nts,ntl->sl", states, errors, optimize=True), errors.sum(axis=(0, 1)),
        ]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_words(docs: DataFrame, per_language: int = 200, words_per_language: int = 20_000, seed: int = 5) -> tuple[list[str], list[str]]:
    """Words of a random sample of about ``per_language`` documents of every language, with their languages."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    random, found = np.random.default_rng(seed), {}
    for row in labelled.filter(drawn < shares[F.col("lang")]).select("lang", F.lower("text").alias("text")).toLocalIterator():
        found.setdefault(row["lang"], []).extend(WORD.findall(row["text"]))
    words, languages = [], []
    for lang in sorted(found):
        own = found[lang]
        chosen = random.permutation(len(own))[:words_per_language]
        words += [own[i] for i in chosen]
        languages += [lang] * len(chosen)
    return words, languages


class LanguageReader:
    """A pickled model with the words it has labelled."""

    def __init__(self, model: bytes):
        network = pickle.loads(model)
        self.languages, self.cache = network.languages, WordCache(network.words)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and probability of every text."""
        names, scores = [], []
        for portion in in_portions(texts):
            words = pc.split_pattern_regex(pc.utf8_lower(portion), NO_LETTERS)
            labelled = self.cache(words.flatten())[1][0]
            sums = np.cumsum(labelled, axis=0, dtype=np.float64)
            ends = np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64)
            totals = np.diff(sums[ends - 1], axis=0, prepend=np.zeros((1, sums.shape[1])))
            for *odds, positions in totals.tolist():
                best = int(np.argmax(odds)) if positions >= 1 else -1
                names.append(self.languages[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, odds[best] / positions)) if best >= 0 else 0.0)
        return names, scores


def fit_languages(training: DataFrame, **sample) -> bytes | None:
    """A pickled model fitted to a sample of labelled rows (doc_id, text, lang); None if there are none."""
    words, languages = labelled_words(training, **sample)
    return pickle.dumps(train_language_model(words, languages)) if words else None


def identify_languages(docs: DataFrame, model: bytes | None) -> DataFrame:
    """``docs`` with lang_pred, the most likely language of every text, and score, its probability.

    All rows and columns stay; columns of these names are replaced. A null text
    or one without letters is ``und`` with score 0, and so is every text if there
    is no model because no training row had a language.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = loaded(LanguageReader, model).predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = in_small_batches(docs).select(F.struct(*kept).alias("row"), predicted(F.col("text").cast("string")).alias("language"))
    return found.select("row.*", "language.*")
