"""Score toxicity after undoing disguised spelling.

Writers hide words by look-alike signs (``1d10t``), separators (``i-d-i-o-t``, ``i d i o t``)
and repetition (``idiooot``). That is a noisy channel: each sign of a written word may stand for
several letters or for none, and a space among single signs may end a word or not. The likeliest
spelling under a model of the letter sequences of the corpus is found by the Viterbi method, and
the restored words are looked up in a learnt word list.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import add_columns, keep_rows, pieces, utf8

#: Labelled documents that a word list is learnt from, at most about so many.
TRAIN_DOCS = 3_000
#: A document is predicted toxic from this score on.
TOXIC_FROM = 0.5
#: Written words whose weight a task remembers.
CACHE_WORDS = 1_000_000

#: Lengths of the word beginnings that count like whole words, since endings vary.
STEMS = range(4, 10)

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou", "%": "aeiou", "?": "aeiou"}
SEPARATORS = ".-_*~'`,:;/\\|^="
#: Log probability of a look-alike, of a separator put in, and of a letter repeated.
LOOK_ALIKE, SEPARATOR, REPEAT = -1.5, -1.0, -2.5

#: Letters in a counted sequence, and how many sightings its shorter ending is worth.
ORDER, SHORTER = 5, 4.0

_STATES = 27  # 0 is the border of a word, then a to z
_CONTEXTS = _STATES**(ORDER - 1)
_SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_TRIM = re.compile(r"^[^a-z0-9@$]+|[^a-z0-9]+$")
_ENDS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
#: Letters only, none three times in a row: ordinary spelling, which stands for itself.
_PLAIN = re.compile(r"(?!.*(.)\1\1)[a-z]*", re.DOTALL)


def _channel() -> tuple[np.ndarray, np.ndarray]:
    """Per ASCII sign: log probability of standing for each letter or a border, and for nothing."""
    letters, nothing = np.full((128, _STATES), -np.inf), np.full(128, -8.0)
    for i in range(26):
        letters[97 + i, 1 + i], nothing[97 + i] = 0, -np.inf
    for sign, meant in LOOK_ALIKES.items():
        for letter in meant:
            letters[ord(sign), ord(letter) - 96] = LOOK_ALIKE - np.log(len(meant))
        nothing[ord(sign)] = -np.inf
    nothing[[ord(s) for s in SEPARATORS]] = SEPARATOR
    letters[ord(" "), 0] = nothing[ord(" ")] = 0
    return letters, nothing


LETTERS, NOTHING = _channel()


def fold(text: str) -> str:
    """Lower case without accents, so that accented look-alikes count as their letter."""
    text = text.lower()
    return text if text.isascii() else "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def written_words(text: str) -> list[str]:
    """Words between white space, plus runs of single signs, which may hold several words."""
    words = text.lower().split()
    return words + _SPACED.findall(text.lower())


def readings(written: str, restored: str) -> list[list[str]]:
    """The restored words; with accents, also the word as written."""
    return [restored.split()] if written.isascii() else [restored.split(), [written.replace(" ", "").strip(_ENDS)]]


def word_forms(word: str) -> set[str]:
    """A word and its beginnings, marked by a hyphen."""
    return {word[:n] + "-" for n in STEMS if len(word) >= n} | {word} - {""}


def forms(written: str, restored: str) -> set[str]:
    """The forms of all words that a written word or run may stand for."""
    return {f for words in readings(written, restored) for word in words for f in word_forms(word)}


class LetterModel:
    """Log probability of a letter after those before it, from counts of ORDER letters in a row.

    Each length of sequence is smoothed by the next shorter one. Lengths below ORDER have a full
    table; of the longest, only the sequences that occur are held.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        chance = np.full(_STATES, 1 / _STATES)
        for length in range(1, ORDER):
            seen = np.bincount(codes % _STATES**length, counts, _STATES**length).reshape((_STATES,) * length)
            if length > 1:
                seen[0, 0] = 0  # two borders in a row: what came before is not known
            chance = (seen + SHORTER * chance) / (seen.sum(axis=-1, keepdims=True) + SHORTER)
        self.short = np.log(chance).ravel()
        known = codes // _STATES**(ORDER - 2) > 0
        order = codes[known].argsort()
        self.codes, counts = codes[known][order], counts[known][order]
        self.contexts, place = np.unique(self.codes // _STATES, return_inverse=True)
        total = np.bincount(place, counts, len(self.contexts)) + SHORTER
        self.chances = np.log((counts + SHORTER * chance.ravel()[self.codes % _CONTEXTS]) / total[place]).astype(np.float32)
        self.rest = np.log(SHORTER / total).astype(np.float32)

    def after(self, context: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
        """``context`` holds the last ORDER - 1 letters as one number in base 27."""
        code = context * _STATES + letter
        said = self.short[code % _CONTEXTS]
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            said = said + np.where(self.contexts[at] == context, self.rest[at], 0)
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            said = np.where(self.codes[at] == code, self.chances[at], said)
        return said


def _decode(signs: np.ndarray, model: LetterModel) -> np.ndarray:
    """Likeliest letter for each sign of each row, 0 for a border, -1 for none. Zeros fill up the rows.

    All letter contexts that a row can have reached are followed, each by its best path.
    """
    row, context, score = np.arange(len(signs)), np.zeros(len(signs), np.int64), np.zeros(len(signs))
    steps = []
    for t in range(signs.shape[1]):
        sign = signs[row, t]
        skip = np.where(sign == 0, 0.0, NOTHING[sign])
        if t:
            before = np.where(signs[row, t - 1] == ord(" "), signs[row, max(t - 2, 0)], signs[row, t - 1])
            skip = np.where((sign == before) & (sign > 0), np.maximum(skip, REPEAT), skip)
        silent = np.flatnonzero(skip > -np.inf)
        source, choice = np.nonzero(LETTERS[sign] > -np.inf)
        said = score[source] + LETTERS[sign[source], choice] + model.after(context[source], choice)
        came = np.concatenate([silent, source])
        letter = np.concatenate([np.full(len(silent), -1), choice])
        score = np.concatenate([score[silent] + skip[silent], said])
        context = np.concatenate([context[silent], (context[source] * _STATES + choice) % _CONTEXTS])
        place = row[came] * _CONTEXTS + context
        order = np.lexsort((-score, place))
        best = order[np.append(True, np.diff(place[order]) > 0)]
        row, context, score = row[came[best]], context[best], score[best]
        steps.append((came[best].astype(np.int32), letter[best].astype(np.int8)))
    order = np.lexsort((-(score + model.after(context, 0)), row))
    at = order[np.append(True, np.diff(row[order]) > 0)]
    out = np.full(signs.shape, -1, np.int8)
    for t in range(signs.shape[1] - 1, -1, -1):
        came, letter = steps[t]
        out[:, t], at = letter[at], came[at]
    return out


def restore(words: list[str], model: LetterModel) -> list[str]:
    """The likeliest spelling of each folded word, and the likeliest words of each run of single signs."""
    restored = list(words)
    todo = sorted((i for i, w in enumerate(words) if w and not _PLAIN.fullmatch(w)), key=lambda i: len(words[i]))
    while todo:
        # A block holds at most so many signs, so that one endless word is handled alone.
        size = max(1, min(len(todo), 4096, 400_000 // max(1, len(words[todo[min(len(todo), 4096) - 1]]))))
        block, todo = todo[:size], todo[size:]
        signs = np.zeros((len(block), len(words[block[-1]])), np.int64)
        for row, i in enumerate(block):
            code = np.frombuffer(words[i].encode("ascii", "replace"), np.uint8)
            signs[row, :len(code)] = code
        for i, letters in zip(block, _decode(signs, model)):
            letters = letters[letters >= 0]
            restored[i] = np.where(letters > 0, letters + 96, ord(" ")).astype(np.uint8).tobytes().decode().strip()
    return restored


def letter_model(docs: DataFrame, text: str = "text") -> LetterModel:
    """Count the letter sequences of all documents, with one border between words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(256, np.int32)
        state[97:123] = state[65:91] = np.arange(1, _STATES)
        for batch in pieces(batches, text):
            data, ends = utf8(batch.column(text))
            # 255 is no byte of UTF-8. It parts the documents, so that no sequence spans two.
            data = np.concatenate([np.insert(data, np.repeat(ends[:-1], ORDER), 255), np.full(1, 255, np.uint8)])
            seen = state[data]
            seen = seen[np.append(True, (seen[1:] > 0) | (seen[:-1] > 0) | (data[1:] == 255))]
            code = np.zeros(len(seen) - ORDER + 1, np.int32)
            for i in range(ORDER):
                code = code * _STATES + seen[i:len(seen) - ORDER + 1 + i]
            codes, counts = np.unique(code[code % _STATES**2 > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts, pa.int64())], names=["code", "n"])

    found = docs.select(text).mapInArrow(count, "code int, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return LetterModel(found["code"].to_numpy().astype(np.int64), found["n"].to_numpy())


@dataclass
class ToxicityModel:
    """Letter model, weights of telling words, and the calibration of their sum to a score."""

    letters: LetterModel
    words: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def weigh(self, texts: list[str]) -> np.ndarray:
        """Sum of the weights of all restored words of each text."""
        written = [written_words(t) for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known = self.known
        new = list({w for words in written for w in words if w not in known})
        for word, plain in zip(new, restore([_TRIM.sub("", fold(w)) for w in new], self.letters)):
            known[word] = max(sum(max((self.words.get(f, 0.0) for f in word_forms(w)), default=0.0) for w in reading) for reading in readings(word, plain))
        return np.array([sum(map(known.__getitem__, words)) for words in written])

    def score(self, texts: pa.Array) -> np.ndarray:
        weights = self.weigh([t or "" for t in texts.to_pylist()])
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(weights, 20) + self.offset, -30, 30)))


def fit(texts: list[str], labels: list[int], letters: LetterModel) -> ToxicityModel:
    """Learn telling words and word beginnings from labelled documents (1 toxic, 0 not).

    They are taken one at a time: the one found in most toxic documents not yet explained, if
    nine in ten documents that hold it are toxic. So words that only keep toxic words company
    are left out. Then come those as frequent that no clean document holds. Without toxic
    documents the list is empty.
    """
    written = [set(written_words(t)) for t in texts]
    every = list(set().union(*written))
    restored = dict(zip(every, restore([_TRIM.sub("", fold(w)) for w in every], letters)))
    toxic = {i for i, label in enumerate(labels) if label}
    in_toxic = Counter(f for i in toxic for f in set().union(*(forms(w, restored[w]) for w in written[i])))
    usual = max(3, len(toxic) // 50)
    frequent = {f for f, n in in_toxic.items() if n >= usual}
    # Only what toxic documents often hold is counted elsewhere, which keeps the counts small.
    told = {w: found for w, plain in restored.items() if (found := forms(w, plain) & frequent)}
    held = [set().union(*(told[w] for w in words if w in told)) for words in written]
    clean = Counter(w for i, words in enumerate(held) if i not in toxic for w in words)
    telling = {w for w in frequent if in_toxic[w] >= 9 * clean[w]}
    left, weights = set(toxic), {}
    gain = Counter(w for i in left for w in held[i] & telling)
    while gain and gain[word := max(gain, key=lambda w: (gain[w], in_toxic[w], w))] >= 3:
        weights[word] = float(np.log((in_toxic[word] + 1) / (clean[word] + 1)))
        for i in [i for i in left if word in held[i]]:
            left.discard(i)
            gain.subtract(held[i] & telling)
    if weights:
        usual = max(usual, np.median([in_toxic[w] for w in weights]) / 2)
        weights |= {w: float(np.log(in_toxic[w] + 1)) for w in telling if in_toxic[w] >= usual and not clean[w]}
    model, good = ToxicityModel(letters, weights), np.array(labels, float)
    x = np.stack([np.minimum(model.weigh(texts), 20), np.ones(len(texts))], axis=1) if texts else np.zeros((0, 2))
    fitted = np.array([0.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (good - p) - 0.05 * fitted)
        fitted = fitted + np.clip(change, -2, 2)
    model.slope, model.offset = float(max(fitted[0], 0)), float(fitted[1])
    model.known = {}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to every row. A null text counts as empty."""
    return add_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType())]),
                       lambda: lambda batch: [model.score(batch.column(text))])


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Drop the rows whose text scores TOXIC_FROM or more; columns stay."""
    return keep_rows(docs, text, lambda: lambda batch: model.score(batch.column(text)) < TOXIC_FROM)
