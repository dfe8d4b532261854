"""Byte-pair encoding of whole texts by speculation: propose, verify, repair.

A tokenizer file of the `tokenizers` library (BPE with an end-of-word suffix, lower case, white
space dropped) is applied without running its merges on most words:

* greedy longest match proposes tokens for every new word of a batch;
* a sequence of tokens is what merging gives exactly when no merge across a border between two
  tokens comes before the merges that form them, so all adjacent pairs of the batch are tested at
  once by undoing merges, latest first, and looking for an earlier one across the border;
* only words with a failing pair are merged exactly.

Texts split into words at white space, words repeat, and so each task keeps the words it has seen,
up to `CACHE_LETTERS` letters of them.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from churnlend.llm.storage import corpus_table

TOKENIZER = "word_bpe_49k.json"
CACHE_LETTERS = 3_000_000
SUFFIX = "</w>"
#: Longer words (in bytes) are merged one by one; the others as rows of a matrix.
ROW_BYTES = 32
_NEVER = np.int64(2**40)
#: Tells a token at the end of a word from one inside it, in the hash of its bytes.
_WORD_END = np.uint64(0xD6E8FEB86659FD93)
_SPACE = r"\t-\r\x20\x85\p{Z}"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Lookup:
    """Values by 64-bit key for whole arrays; most absent keys fail on a small table of bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: int):
        order = np.argsort(keys)
        self.keys, self.values, self.absent = keys[order], values[order], absent
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), self.absent, dtype=np.int64)
        hit = np.flatnonzero(self.maybe[self._slot(keys)])
        place = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
        true = self.keys[place] == keys[hit]
        out[hit[true]] = self.values[place[true]]
        return out


class WordBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != SUFFIX or model["ignore_merges"]:
            raise ValueError("needs a BPE tokenizer file with an end-of-word suffix")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max(*ids.values(), *self.special.values()) + 1, "", dtype=object)
        for t, i in {**ids, **self.special}.items():
            self.tokens[i] = t

        letters = _byte_characters()
        self.byte_ids = np.array([[ids[c] for c in letters], [ids[c + SUFFIX] for c in letters]])
        self._index_words(ids, {c: b for b, c in enumerate(letters)})
        self._index_merges(ids, model["merges"])

        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.parts = regex.compile(split.replace(r"\s", _SPACE) + r"|\r")
        self.odd_space = regex.compile(r"[\x1c-\x1f]")
        self.spaced = regex.compile(f"[^{_SPACE}]+")
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: The ids of each run of text seen so far, as the bytes of 32-bit integers.
        self.seen: dict[str, bytes] = {}
        self.letters = 0

    def _index_words(self, ids: dict[str, int], byte_of: dict[str, int]) -> None:
        """Tokens by a hash of their bytes, for the greedy match."""
        own = {i: (bytes(byte_of[c] for c in t.removesuffix(SUFFIX)), t.endswith(SUFFIX)) for t, i in ids.items()}
        self.longest = max(len(b) for b, _ in own.values())
        base = 0x2545F4914F6CDD1D
        self.powers = np.array([pow(base, i, 2**64) for i in range(self.longest + ROW_BYTES + 1)], np.uint64)
        self.inverses = np.array([pow(base, -i, 2**64) for i in range(self.longest + ROW_BYTES + 1)], np.uint64)
        keys = [(sum((b + 1) * int(self.powers[k]) for k, b in enumerate(bs)) + end * int(_WORD_END)) % 2**64 for bs, end in own.values()]
        self.word_id = _Lookup(np.array(keys, np.uint64), np.array(list(own)), -1)

    def _index_merges(self, ids: dict[str, int], merges: list) -> None:
        """The merge behind each token, and each merge's rank and result by its pair of ids."""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = np.array([ids[a] for a, _ in pairs]), np.array([ids[b] for _, b in pairs])
        self.result = np.array([ids[a.removesuffix(SUFFIX) + b] for a, b in pairs])
        self.pair_rank = _Lookup(self._code(left, right), np.arange(len(pairs)), int(_NEVER))
        n = len(self.tokens)
        self.left, self.right, self.rank = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
        self.left[self.result], self.right[self.result], self.rank[self.result] = left, right, np.arange(len(pairs))
        made = np.flatnonzero(self.rank >= 0)
        #: Tokens that merging their own text gives; a greedy match may also hit others.
        self.own = np.ones(n, dtype=bool)
        self.own[made] = self.compatible(self.left[made], self.right[made], 2 * self.rank[made])

    @staticmethod
    def _code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a << 20 | b).astype(np.uint64)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge joins the texts of tokens a and b, which stand side by side, `before` that time.

        Merges of one rank run from left to right, so the time of a merge is twice its rank, and one
        more on the right of the border.
        """
        good = np.ones(len(a), dtype=bool)
        at, before = np.arange(len(a)), np.broadcast_to(before, len(a))
        while len(at):
            joined = 2 * self.pair_rank(self._code(a, b)) < before
            good[at[joined]] = False
            left, right = 2 * self.rank[a], 2 * self.rank[b] + 1
            undo, before = left > right, np.maximum(left, right)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
            going = ~joined & (before >= 0)
            at, a, b, before = at[going], a[going], b[going], before[going]
        return good

    def _proposed(self, letters: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest tokens from the left for each row of bytes: ids and their number, 0 if none fit the end."""
        width = letters.shape[1]
        total = np.zeros((len(size), width + 1), dtype=np.uint64)
        np.cumsum((letters + np.uint64(1)) * self.powers[:width], axis=1, out=total[:, 1:])
        ids, count = np.zeros(letters.shape, dtype=np.int64), np.zeros(len(size), dtype=np.int64)
        row, at = np.arange(len(size)), np.zeros(len(size), dtype=np.int64)
        while len(row):
            found, step = np.full(len(row), -1), np.zeros(len(row), dtype=np.int64)
            left = size[row] - at
            for n in range(min(int(left.max()), self.longest), 0, -1):
                open_ = np.flatnonzero((found < 0) & (left >= n))
                r, a = row[open_], at[open_]
                got = self.word_id((total[r, a + n] - total[r, a]) * self.inverses[a] + (left[open_] == n) * _WORD_END)
                found[open_], step[open_] = got, n
            ids[row, count[row]] = found
            count[row] += 1
            count[row[found < 0]] = 0
            at = at + step
            going = (found >= 0) & (at < size[row])
            row, at = row[going], at[going]
        return ids, count

    def _merged(self, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of each row of byte tokens: lowest rank first, then leftmost."""
        out, count = ids.copy(), size.copy()
        row, m = np.arange(len(size)), ids.copy()
        width = m.shape[1]
        inside = np.arange(width - 1) < size[:, None] - 1
        ranks = np.full((len(size), width), _NEVER)
        ranks[:, :-1][inside] = self.pair_rank(self._code(m[:, :-1][inside], m[:, 1:][inside]))
        place = np.arange(width)
        while len(row):
            k = ranks.argmin(axis=1)
            i = np.arange(len(row))
            least = ranks[i, k]
            done = least >= _NEVER
            if done.any():
                out[row[done]] = m[done]
                row, m, ranks, k, least = row[~done], m[~done], ranks[~done], k[~done], least[~done]
                i = np.arange(len(row))
            m[i, k] = self.result[least]
            after = place > k[:, None]
            m[:, :-1] = np.where(after[:, :-1], m[:, 1:], m[:, :-1])
            ranks[:, :-1] = np.where(after[:, :-1] | (place[:-1] == k[:, None]), ranks[:, 1:], ranks[:, :-1])
            count[row] -= 1
            before, behind = np.flatnonzero(k > 0), np.flatnonzero(k < count[row] - 1)
            ranks[before, k[before] - 1] = self.pair_rank(self._code(m[before, k[before] - 1], m[before, k[before]]))
            ranks[behind, k[behind]] = self.pair_rank(self._code(m[behind, k[behind]], m[behind, k[behind] + 1]))
        return out, count

    def _merged_long(self, parts: list[int]) -> list[int]:
        """Exact merging of one long word, with a heap of the possible merges."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = lambda a, b: self.pair_rank(self._code(np.array([a]), np.array([b])))[0]
        first = self.pair_rank(self._code(np.array(parts[:-1]), np.array(parts[1:])))
        heap = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r < _NEVER]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(self.result[r]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (new := rank(parts[x], parts[y])) < _NEVER:
                    heapq.heappush(heap, (int(new), x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def _encode_rows(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (in rows) and their number for words of at most ROW_BYTES bytes."""
        width = int(size.max())
        inside = np.arange(width) < size[:, None]
        letters = np.zeros(inside.shape, dtype=np.uint8)
        letters[inside] = data[(start[:, None] + np.arange(width))[inside]]
        ids, count = self._proposed(letters, size)
        good = count > 0
        held = np.arange(width) < count[:, None]
        good &= (self.own[ids] | ~held).all(axis=1)
        row, col = np.nonzero(held[:, 1:] & good[:, None])
        good[row[~self.compatible(ids[row, col], ids[row, col + 1])]] = False
        if len(bad := np.flatnonzero(~good)):
            last = np.arange(width) == size[bad, None] - 1
            ids[bad], count[bad] = self._merged(self.byte_ids[last.astype(int), letters[bad]], size[bad])
        return ids, count

    def _learn(self, runs: list[str]) -> None:
        """Encode runs of text without white space, all together, and keep the results."""
        plain = unicodedata.normalize("NFC", "\r".join(runs)).replace("Σ", "σ").lower()
        data = np.frombuffer("\n".join([*self.parts.findall(plain), ""]).encode("utf-8", "replace"), dtype=np.uint8)
        stop = np.flatnonzero(data == 10)
        start = np.concatenate(([0], stop[:-1] + 1)) if len(stop) else stop
        size, border = stop - start, data[start] == 13
        run = np.cumsum(border)[~border]
        start, size = start[~border], size[~border]
        where, found = [], []
        for low, high in ((0, 8), (8, 16), (16, ROW_BYTES)):
            group = np.flatnonzero((size > low) & (size <= high))
            for at in range(0, len(group), 50_000):
                part = group[at : at + 50_000]
                ids, count = self._encode_rows(data, start[part], size[part])
                held = np.arange(ids.shape[1]) < count[:, None]
                where.append(np.repeat(part, count))
                found.append(ids[held])
        for w in np.flatnonzero(size > ROW_BYTES):
            letters = data[start[w] : start[w] + size[w]]
            ids = self._merged_long([*self.byte_ids[0, letters[:-1]].tolist(), int(self.byte_ids[1, letters[-1]])])
            where.append(np.full(len(ids), w))
            found.append(np.array(ids))
        word, flat = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (where, found))
        order = np.argsort(word, kind="stable")
        all_ids = flat[order].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(run[word], minlength=len(runs)))).tolist() if len(word) else [0] * len(runs)
        self.seen.update((r, all_ids[a:b]) for r, a, b in zip(runs, [0, *ends], ends, strict=False))

    def _cut(self, texts: list[str | None]) -> list[list[int | list[str]]]:
        """Each text as special tokens and lists of words, after learning the words that are new."""
        cut, distinct = [], set()
        for text in texts:
            pieces: list[int | list[str]] = []
            for part in self.between.split(text or "") if "<|" in (text or "") else [text or ""]:
                if part in self.special:
                    pieces.append(self.special[part])
                else:
                    pieces.append(self.spaced.findall(part) if self.odd_space.search(part) else part.split())
                    distinct.update(pieces[-1])
            cut.append(pieces)
        if new := [r for r in distinct if r not in self.seen]:
            if self.letters > CACHE_LETTERS:
                self.seen.clear()
                self.letters, new = 0, list(distinct)
            self.letters += sum(map(len, new))
            self._learn(new)
        return cut

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        cut, ids = self._cut(texts), self.seen.__getitem__
        return [sum(1 if isinstance(p, int) else sum(map(len, map(ids, p))) // 4 for p in pieces) for pieces in cut]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty. Special tokens in a text keep their ids."""
        cut, ids = self._cut(texts), self.seen.__getitem__
        return [np.frombuffer(b"".join([np.int32(p).tobytes() if isinstance(p, int) else b"".join(map(ids, p)) for p in pieces]), dtype=np.int32) for pieces in cut]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def _loaded(text: str) -> WordBpe:
    return WordBpe(text)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """`docs` without its text, with `token_ids`; `tokenizer` is the JSON text of a tokenizer file.

    Null and empty texts have no ids. Every row is encoded for itself, so repeated rows and ids,
    nulls in other columns and an empty table need no care.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield part[kept].assign(token_ids=bpe.encode(part[text_col].tolist()))

    schema = docs.drop(text_col).schema.add("token_ids", ArrayType(IntegerType()))
    return docs.mapInPandas(run, schema)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each text, 0 for null; a column called `name` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(shared.value)
        for texts in batches:
            yield pd.Series([n for at in range(0, len(texts), 500) for n in bpe.count(texts[at : at + 500].tolist())], dtype="int64")

    return docs.withColumn(name, counted(text_col))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of `docs` (doc_id, text), encoded and decoded in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    digest = lambda text: sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = bpe.encode(part["text"].tolist())
                listed = [digest(" ".join(map(str, i.tolist()))) for i in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": [len(i) for i in ids], "ids_sha256": listed, "decoded_sha256": [digest(bpe.decode(i)) for i in ids]})

    return docs.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with `decoded`: the tokens of `token_ids` joined by spaces."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(shared.value)
        for ids in batches:
            yield ids.map(bpe.decode)

    return encoded.withColumn("decoded", decoded("token_ids"))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    `tokenizer_path` defaults to the word tokenizer in the folder `TOKENIZER_DIR`.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_digests(corpus_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
