"""Toxic documents by a support vector machine on a subsequence string kernel.

The kernel compares two texts by the subsequences of three letters they share, each weighted by
how far it stretches, so `idiot`, `idiioot` and `i-d-i-o-t` stay alike although letters are gapped
or inserted. Labels belong to documents; training first finds which words carry them, and then which
sentences do where no word does, as in a threat made of ordinary words.

1. words that occur almost only in toxic documents, beyond chance, count as toxic. Of each family of
   copied documents one counts, or the words of a much copied text would look telling;
2. the machine learns these words, with damaged variants, against the words of clean documents, in
   the space of `LANDMARKS` words (Nyström), and again with the clean words it got most wrong;
3. its weights on the landmarks are summed up into one weight for each subsequence, so that scoring
   a word takes a few look-ups, however many landmarks there are;
4. a document's most toxic word gives its probability, fitted on the training documents;
5. a second machine learns whole sentences of the toxic documents that step 4 misses, against those of
   clean ones. At first all their sentences count as toxic, then only the worst of each document. Its
   probabilities are fitted on documents that it has not seen; the higher of both counts.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.labelled import held_out, training_rows
from churnlend.llm.storage import corpus_table

#: Training documents at most, toxic and clean.
TOXIC_ROWS, CLEAN_ROWS = 1500, 4500
#: Clean words to find the machine's mistakes among.
CLEAN_WORDS = 100_000
LANDMARKS = 192
#: Letters that a subsequence may stretch over, and the weight of each of them.
STRETCH, DECAY = 5, 0.7
#: Longer words are read in windows of this length that overlap by half.
WINDOW = 24

#: Sentences are read in windows of this length that overlap by half.
SENTENCE = 160
#: Windows of a toxic and of a clean document to learn from, and the fewest toxic documents to learn sentences from.
TOXIC_WINDOWS, CLEAN_WINDOWS, FEWEST = 16, 2, 20

#: Subsequences are hashed into this many bits.
HASH_BITS = 21

_START = 1
#: Letters from here on have no capitals.
_TABLE = 0x1F000
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
#: Signs often put in the place of a letter.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "!": ""}


def _alphabet() -> np.ndarray:
    """The small letter of each code point below `_TABLE`, `_START` for white space, 0 for signs to pass over."""
    codes = np.arange(_TABLE, dtype=np.uint32)
    for c in range(_TABLE):
        sign, kind = chr(c), unicodedata.category(chr(c))
        if sign.isspace():
            codes[c] = _START
        elif kind[0] in "PCZ" or 0x300 <= c < 0x370 or (c < 0x250 and kind[0] != "L"):
            codes[c] = 0
        elif len(sign.lower()) == 1:
            codes[c] = ord(sign.lower())
    for sign, letter in _STAND_INS.items():
        codes[ord(sign)] = ord(letter) if letter else 0
    return codes


_CODES = _alphabet()
_GAPS = [(a, b) for b in range(2, STRETCH) for a in range(1, b)]


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _CODES[np.minimum(points, _TABLE - 1)]
    beyond = np.flatnonzero(points >= _TABLE)
    codes[beyond] = points[beyond]
    return codes


def _rows(words: list[str]) -> np.ndarray:
    """A row of codes for each word: the start mark, up to `WINDOW` letters, zeros."""
    rows = np.zeros((len(words), WINDOW + 1 + STRETCH), dtype=np.uint32)
    rows[:, 0] = _START
    for row, word in zip(rows, words, strict=True):
        code = _codes(word)
        code = code[code > _START][:WINDOW]
        row[1 : len(code) + 1] = code
    return rows


def _subsequences(rows: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each pair of gaps: the weight, and the hashes of the subsequences; 0 where they run past the end."""
    n = rows.shape[1] - STRETCH
    x, y, z = (rows * f for f in _FACTORS)
    for a, b in _GAPS:
        yield DECAY ** (b - 2), ((x[:, :n] + y[:, a : a + n] + z[:, b : b + n]) >> (32 - HASH_BITS)) * (rows[:, b : b + n] > 0)


#: The kernel's length of a word by its number of letters, as if no subsequence repeated.
_NORM = np.sqrt([1 + sum(DECAY ** (2 * b - 4) * max(0, n - b) for _, b in _GAPS) for n in range(SENTENCE + 2)]).astype(np.float32)


def _norms(rows: np.ndarray) -> np.ndarray:
    return _NORM[np.count_nonzero(rows, axis=1)]


class WordScorer:
    """Margins of words under the machine, from one weight for each subsequence."""

    def __init__(self, weights: np.ndarray, bias: float, calibration: tuple[float, ...] = (0.0, 1.0)):
        self.weights, self.bias, self.calibration = weights, bias, calibration

    def _segments(self, code: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The margin of each segment of `code`; segments begin at `start` and have a few letters."""
        size = np.diff(start, append=len(code))
        left = np.repeat(start + size, size) - np.arange(len(code))  # places to the segment's end
        padded = np.concatenate([code, np.zeros(STRETCH, code.dtype)])
        (x, y, z), n = (padded * f for f in _FACTORS), len(code)
        total = np.zeros(n, dtype=np.float32)
        for a, b in _GAPS:
            found = self.weights[(x[:n] + y[a : a + n] + z[b : b + n]) >> (32 - HASH_BITS)]
            total += np.float32(DECAY ** (b - 2)) * found * (left > b)
        return np.add.reduceat(total, start) / _NORM[np.minimum(size, WINDOW + 1)] + self.bias

    def worst(self, texts: Sequence[str | None]) -> np.ndarray:
        """The margin of each text's most toxic word, from -2 (also for texts without words) to 2.

        A run of four or more single letters is read as one word, and a word longer than `WINDOW` in
        windows that overlap by half.
        """
        code = _codes("\n" + "\n".join([t or "" for t in texts]) + "\n")
        doc = np.repeat(np.arange(len(texts) + 1), [*(len(t or "") + 1 for t in texts), 1])
        code, doc = code[code > 0], doc[code > 0]
        start = np.flatnonzero(code == _START)
        single = np.diff(start, append=len(code)) == 2
        edge = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
        joined = np.concatenate([np.arange(a + 1, b) for a, b in zip(edge[::2], edge[1::2], strict=True) if b - a > 3] or [np.empty(0, np.int64)])
        joined = joined[doc[start[joined]] == doc[start[joined - 1]]]
        keep = np.ones(len(code), dtype=bool)
        keep[start[joined]] = False
        code, doc = code[keep], doc[keep]

        start = np.flatnonzero(code == _START)
        size = np.diff(start, append=len(code))
        place = np.arange(len(code)) - np.repeat(start, size)
        cuts = np.flatnonzero(place % (WINDOW + 1) == 0)
        margin, owner = [self._segments(code, cuts)], [doc[cuts]]
        margin[0][np.diff(cuts, append=len(code)) < 2] = -2
        if (long := np.repeat(size > WINDOW + 1, size)).any():
            inner, at = code[long], place[long]
            cuts = np.flatnonzero((at == 0) | (at % (WINDOW + 1) == WINDOW // 2))
            margin.append(self._segments(inner, cuts))
            owner.append(doc[long][cuts])
        out = np.full(len(texts) + 1, -2.0)
        np.maximum.at(out, np.concatenate(owner), np.concatenate(margin))
        return np.minimum(out[:-1], 2)

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        a, b = self.calibration
        return 1 / (1 + np.exp(-(a + b * self.worst(texts))))


def _sentences(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all texts, the places from each to its sentence's end, and each window's start, end and text.

    A sentence ends at a line's end, or at white space after a full stop, question or exclamation mark.
    """
    joined = "\n" + "\n".join([t or "" for t in texts]) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    code = _codes(joined)
    border = (points == 10) | ((code == _START) & np.isin(np.roll(points, 1), [ord(c) for c in ".!?…。！？"]))
    doc = np.repeat(np.arange(len(texts) + 1), [*(len(t or "") + 1 for t in texts), 1])
    border, doc, code = border[code > 0], doc[code > 0], code[code > 0]
    start = np.flatnonzero(border)
    size = np.diff(start, append=len(code))
    left = np.repeat(start + size, size) - np.arange(len(code))
    windows = np.maximum(1, -(-size // (SENTENCE // 2)) - 1)
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    first = np.repeat(start, windows) + number * (SENTENCE // 2)
    last = np.minimum(first + SENTENCE, np.repeat(start + size, windows))
    worded = last - first > 3
    return code, left, first[worded], last[worded], doc[first[worded]]


class SentenceScorer:
    """Margins of sentences under the machine, from one weight for each subsequence."""

    def __init__(self, weights: np.ndarray, bias: float, calibration: tuple[float, ...] = (0.0, 1.0)):
        self.weights, self.bias, self.calibration = weights, bias, calibration

    def worst(self, texts: Sequence[str | None]) -> np.ndarray:
        """The margin of each text's most toxic sentence, from -2 (also for texts without words) to 2."""
        code, left, first, last, doc = _sentences(texts)
        padded = np.concatenate([code, np.zeros(STRETCH, code.dtype)])
        (x, y, z), n = (padded * f for f in _FACTORS), len(code)
        total = np.zeros(n + 1)
        for a, b in _GAPS:
            total[1:] += DECAY ** (b - 2) * self.weights[(x[:n] + y[a : a + n] + z[b : b + n]) >> (32 - HASH_BITS)] * (left > b)
        total = np.cumsum(total)
        out = np.full(len(texts), -2.0)
        np.maximum.at(out, doc, (total[last] - total[first]) / _NORM[last - first] + self.bias)
        return np.minimum(out, 2)

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        a, b = self.calibration
        return 1 / (1 + np.exp(-(a + b * self.worst(texts))))


class ToxicityScorer:
    """The higher probability of a text's worst word and, if sentences were learned, of its worst sentence."""

    def __init__(self, words: WordScorer, sentences: SentenceScorer | None):
        self.words, self.sentences = words, sentences

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        by_word = self.words.probabilities(texts)
        return by_word if self.sentences is None else np.maximum(by_word, self.sentences.probabilities(texts))


def _words(text: str) -> np.ndarray:
    """The distinct words of a text."""
    return np.array(sorted(set(map(_plain, text.lower().split())) - {""}), dtype=object)


def _hashed(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False)


def _phrases(text: str | None) -> np.ndarray:
    """The hashes of three words in a row; few texts share many of them unless one is a copy."""
    words = (text or "").lower().split()
    return _hashed(np.array([" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))], dtype=object)) if words else np.empty(0, dtype=np.uint64)


def _among(hashes: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which hashes are in the array `ascending`."""
    place = np.searchsorted(ascending, hashes)
    return ascending[np.minimum(place, len(ascending) - 1)] == hashes if len(ascending) else np.zeros(len(hashes), dtype=bool)


def _families(docs: list[np.ndarray]) -> list[int]:
    """One document of each family of copies: none shares a band of minimums with an earlier one."""
    seen, kept = set(), []
    for i, hashes in enumerate(docs):
        if not len(hashes):
            continue
        least = [int((hashes * np.uint64(2 * k + 0x9E3779B97F4A7C15)).min()) for k in range(0, 36, 2)]
        bands = {(k, *least[k : k + 3]) for k in range(0, 18, 3)}
        if not bands & seen:
            kept.append(i)
        seen |= bands
    return kept


def _plain(word: str) -> str:
    return word.strip(".,;:!?*#%&$|\"'()[]")


def telling_words(docs: list[np.ndarray], toxic: np.ndarray, bits: float = 14) -> np.ndarray:
    """Of the hashed words, those whose documents are toxic far more often than chance allows (`bits` of evidence)."""
    kept = _families(docs)
    if not kept:
        return np.empty(0, dtype=np.uint64)
    prior = min(max(float(toxic[kept].mean()), 1e-3), 1 - 1e-3)
    word, place = np.unique(np.concatenate([docs[i] for i in kept]), return_inverse=True)
    bad = np.repeat(toxic[kept], [len(docs[i]) for i in kept])
    t, c = np.bincount(place[bad], minlength=len(word)), np.bincount(place[~bad], minlength=len(word))
    p = t / (t + c)
    evidence = t * np.log2(np.maximum(p, 1e-9) / prior) + c * np.log2(np.maximum(1 - p, 1e-9) / (1 - prior))
    return word[(p > 0.8) & (evidence >= bits)]


def _spread(words: list[str], n: int, rng: random.Random) -> list[str]:
    """Up to n of the words, taken in turn from those that begin alike, so that each kind is there."""
    kinds: dict[str, list[str]] = {}
    for w in rng.sample(words, len(words)):
        kinds.setdefault(w[:3], []).append(w)
    turns = sorted((i, k, w) for k, ws in kinds.items() for i, w in enumerate(ws))
    return [w for _, _, w in turns[:n]]


def _damaged(word: str, rng: random.Random) -> str:
    at = rng.randrange(1, max(2, len(word)))
    return word[:at] + (rng.choice("aeinorstx") if rng.random() < 0.5 else word[at - 1]) + word[at:]


def _kernel(rows: np.ndarray, landmarks: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The kernel of each row of codes with every landmark; `landmarks` has their features."""
    out = np.zeros((len(rows), landmarks.shape[1]), dtype=np.float32)
    for weight, codes in _subsequences(rows):
        for column in index[codes].T:
            if column.any():
                out += weight * landmarks[column]
    return out / _norms(rows)[:, None].astype(np.float32)


class LandmarkSpace:
    """Coordinates in which inner products are close to the kernel, from its values with some landmarks (Nyström)."""

    def __init__(self, rows: np.ndarray):
        self.used = np.unique(np.concatenate([np.unique(s) for _, s in _subsequences(rows)]))
        self.used = self.used[self.used > 0]
        self.index = np.zeros(1 << HASH_BITS, dtype=np.int32)
        self.index[self.used] = np.arange(1, len(self.used) + 1)
        self.features = np.zeros((len(self.used) + 1, len(rows)), dtype=np.float32)
        for weight, codes in _subsequences(rows):
            row, col = np.nonzero(codes)
            np.add.at(self.features, (self.index[codes[row, col]], row), weight)
        self.features /= _norms(rows).astype(np.float32)
        self.features[0] = 0
        values, vectors = np.linalg.eigh(_kernel(rows, self.features, self.index).astype(np.float64))
        self.root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The coordinates of each row of codes, and a last one for the bias."""
        return np.column_stack([_kernel(rows, self.features, self.index) @ self.root, np.ones(len(rows))])

    def summed(self, w: np.ndarray) -> tuple[np.ndarray, float]:
        """A machine in this space as one weight for each subsequence, and its bias."""
        weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
        weights[self.used] = self.features[1:] @ (self.root @ w[:-1])
        return weights, float(w[-1])


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve((a * c[:, None]).T @ a + ridge * np.eye(x.shape[1]), a.T @ (c * y[inside]))
        if np.abs(new - w).max() < 1e-4:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Bias and weight of a logistic fit."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.array([0.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return tuple(w.tolist())


def _in_parts(scorer: WordScorer | SentenceScorer, texts: list[str], size: int) -> np.ndarray:
    """The margins of many texts, `size` at a time to save memory."""
    return np.concatenate([scorer.worst(texts[i : i + size]) for i in range(0, len(texts), size)] or [np.empty(0)])


def fit_words(texts: list[str], toxic: np.ndarray) -> WordScorer:
    """Fit the machine on documents; without any telling word, every document gets the base rate."""
    rng = random.Random(7)
    # Words are held as hashes; of most only the hash matters.
    docs = [_hashed(_words(t)) for t in texts]
    telling = telling_words(docs, toxic)
    of_clean = [d for d, t in zip(docs, toxic, strict=True) if not t]
    clean_hashes = np.setdiff1d(np.unique(np.concatenate(of_clean)) if of_clean else telling, telling)
    # Hashes are in no order of meaning, so the smallest ones are a random choice.
    wanted = np.sort(np.concatenate([telling, clean_hashes[:CLEAN_WORDS]]))
    found: dict[str, bool] = {}
    for text, hashes in zip(texts, docs, strict=True):
        hit = _among(hashes, wanted)
        if hit.any():
            found.update(zip(_words(text)[hit], _among(hashes[hit], telling).tolist(), strict=True))
    del docs, of_clean
    bad = sorted(w for w, t in found.items() if t and len(w) > 2)
    if not bad:
        rate = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-3), 0.499)
        return WordScorer(np.zeros(1 << HASH_BITS, dtype=np.float32), 0.0, (math.log(rate / (1 - rate)), 0.0))
    pool = sorted(w for w, t in found.items() if not t)
    rng.shuffle(pool)
    good, hard = pool[:4000], []
    positive = bad + [_damaged(w, rng) for w in bad for _ in range(max(2, 600 // len(bad)))]
    scorer = None
    for _ in range(3):
        chosen = _spread(bad, LANDMARKS // 2, rng)
        chosen += (hard + good)[: LANDMARKS - len(chosen)]
        space = LandmarkSpace(_rows(chosen))
        words = positive + good + hard
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(good) + len(hard))])
        x = space.place(_rows(words))
        w = _support_vectors(x, y, np.where(y > 0, len(words) / len(positive) / 4, 1.0))
        scorer = WordScorer(*space.summed(w))
        margin = _in_parts(scorer, pool, 10_000)
        hard = list(dict.fromkeys(hard + [pool[i] for i in np.argsort(-margin)[:2000] if margin[i] > -0.8]))
    scorer.calibration = _logistic(_in_parts(scorer, texts, 50), toxic.astype(float))
    return scorer


def _sentence_rows(texts: list[str], most: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Rows of codes of up to `most` sentence windows of each text, and the texts they are from."""
    rows, owner = [np.zeros((0, SENTENCE + STRETCH), dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    for i, text in enumerate(texts):
        code, _, first, last, _ = _sentences([text])
        chosen = rng.permutation(len(first))[:most]
        place = first[chosen, None] + np.arange(SENTENCE + STRETCH)
        rows.append(np.where(place < last[chosen, None], code[np.minimum(place, len(code) - 1)], 0))
        owner.append(np.full(len(chosen), i))
    return np.concatenate(rows), np.concatenate(owner)


def fit_sentences(texts: list[str], toxic: np.ndarray) -> SentenceScorer | None:
    """Learn which sentences make documents toxic; None if these are fewer than `FEWEST`, or have nothing in common.

    Every other document is learned from, the rest gives the probabilities. Of copies one counts, so
    that none is on both sides.
    """
    if toxic.sum() < FEWEST:
        return None
    kept = _families([_phrases(t) for t in texts])
    bad, good = [texts[i] for i in kept if toxic[i]], [texts[i] for i in kept if not toxic[i]]
    if min(len(bad), len(good)) < FEWEST:
        return None
    rng = np.random.default_rng(7)
    positive, owner = _sentence_rows(bad[::2], TOXIC_WINDOWS, rng)
    negative, _ = _sentence_rows(good[::2], CLEAN_WINDOWS, rng)
    half = LANDMARKS // 2
    space = LandmarkSpace(np.concatenate([rng.permutation(positive)[:half], rng.permutation(negative)[:half]]))
    x, clean = space.place(positive), space.place(negative)
    chosen, share = np.arange(len(x)), 1 / np.bincount(owner)[owner]
    for _ in range(10):
        rows = np.concatenate([x[chosen], clean])
        y = np.concatenate([np.ones(len(chosen)), -np.ones(len(clean))])
        balance = len(clean) / share[chosen].sum() / 4
        w = _support_vectors(rows, y, np.concatenate([share[chosen] * balance, np.ones(len(clean))]))
        order = np.lexsort((-(x @ w), owner))
        worst = order[np.unique(owner[order], return_index=True)[1]]
        if np.array_equal(worst, chosen):
            break
        chosen, share = worst, np.ones(len(x))
    scorer = SentenceScorer(*space.summed(w))
    unseen = bad[1::2] + good[1::2]
    scorer.calibration = _logistic(_in_parts(scorer, unseen, 50), np.arange(len(unseen)) < len(bad[1::2]))
    return scorer if scorer.calibration[1] > 0 else None


def fit_documents(texts: list[str], toxic: np.ndarray) -> ToxicityScorer:
    """Fit both machines; sentences are learned from the documents that no word gives away."""
    words = fit_words(texts, toxic)
    missed = np.concatenate([words.probabilities(texts[i : i + 50]) < 0.5 for i in range(0, len(texts), 50)] or [np.empty(0, dtype=bool)])
    return ToxicityScorer(words, fit_sentences([t for t, m in zip(texts, missed, strict=True) if m], toxic[missed]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityScorer:
    """Learn from at most `TOXIC_ROWS` + `CLEAN_ROWS` labelled documents, never from held-out ones."""
    rows = training_rows(docs, labels, "toxic", {1: TOXIC_ROWS, 0: CLEAN_ROWS}).toPandas()
    return fit_documents(rows["text"].tolist(), rows["label"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with a column `name`: the probability that the whole text is toxic.

    Null and empty texts hold no word and get the lowest score. Only the text counts, so repeated
    rows score alike and other columns pass through whatever they hold; one called `name` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series(np.concatenate([own.probabilities(texts[i : i + 500].tolist()) for i in range(0, len(texts), 500)] or [np.empty(0)]))

    return docs.withColumn(name, score(text_col))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out of training."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scorer = fit_toxicity(docs, corpus_table(spark, folder, "labels"))
    scored = score_toxicity(docs, scorer, name="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
