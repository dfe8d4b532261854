"""Removal of passages that occur earlier in the corpus, byte by byte, over all documents.

A byte goes if it lies in a string of `LENGTH` bytes that also starts earlier: in a document with a
smaller id, or before it in the same document. To find such strings without moving every suffix:

1. Each string of `LENGTH` bytes has an anchor, the piece of `GRAM` bytes with the least hash in it.
   Equal strings have equal anchors at equal places. Neighbouring strings mostly share theirs; they
   form one stretch. One pass counts the anchors of all texts, and only repeated ones go on.
2. Where all stretches around an anchor are equal, every one but the first is a repeat. Only where they
   differ do their bytes move, to be compared suffix by suffix.
3. These suffixes are sorted by merging. Hashes of prefixes tell whether two suffixes agree on a given
   length, so binary search finds how far they agree, and the next byte tells their order. Suffixes that
   agree on `LENGTH` bytes end up side by side, the first one first, and are then compared as bytes.
4. Around very frequent anchors, stretches are dealt to many tasks; what each of them keeps is compared
   once more, by the hashes of whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlend.llm.shingles import mix
from churnlend.llm.storage import corpus_table, stored

LENGTH, GRAM = 100, 24
#: Bytes of text hashed at once, and bytes whose suffixes are sorted at once.
BLOCK, SORTED = 1 << 19, 1 << 21
#: Stretches around one anchor that a task compares.
CHUNK = 2000
#: Bits of each map of hashes, 16 MB whatever their number. Others that pass with them cost time only.
MAP_BITS = 1 << 27
#: The same for anchors with more than `CHUNK` stretches, which are few.
HOT_BITS = 1 << 22

_BASE = 0x9E3779B97F4A7C15
#: Bits for a place in a block, below those of the hash that the anchors are chosen by.
_PLACE = np.uint64(BLOCK - 1)
MARK = "id long, doc long, start long, end long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of all strings in `data`, from one running total."""

    powers = _powers(_BASE, BLOCK)
    inverses = _powers(pow(_BASE, -1, 2**64), BLOCK)

    def __init__(self, data: np.ndarray, seed: int):
        values = mix(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1))
        if len(data) >= len(_Hashes.powers):
            _Hashes.powers, _Hashes.inverses = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 2**64), 2 * len(data))
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * self.powers[: len(data)], out=self.total[1:])

    def of(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.total[at + size] - self.total[at]) * self.inverses[at])

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        left, right = self.total[a + size] - self.total[a], self.total[b + size] - self.total[b]
        return left * self.powers[b] == right * self.powers[a]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at a and b agree on, up to `LENGTH`."""
        size = np.zeros(len(a), dtype=np.int64)
        for step in (64, 32, 16, 8, 4, 2, 1):
            longer = np.minimum(size + step, LENGTH)
            size = np.where(self.same(a, b, longer), longer, size)
        return size


def _pieces(batches: Iterator[pd.DataFrame], block: int) -> Iterator[pd.DataFrame]:
    """Texts (id, doc, text) as pieces of up to `block` bytes in all; each string lies in just one piece."""
    held, size = [], 0
    for batch in batches:
        for key, doc, text in zip(batch["id"], batch["doc"], batch["text"], strict=True):
            for at in range(0, len(text) - LENGTH + 1, block - LENGTH + 1):
                piece = text[at : at + block]
                if size + len(piece) > block:
                    yield pd.DataFrame(held, columns=["id", "doc", "offset", "bytes"])
                    held, size = [], 0
                held.append((key, doc, at, piece))
                size += len(piece)
    if held:
        yield pd.DataFrame(held, columns=["id", "doc", "offset", "bytes"])


def _stretches(pieces: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The stretches of strings with one anchor, in the order of the texts, and all bytes.

    id, doc, start: where the first string starts; strings: their number; lead: bytes before the
    anchor; anchor, content: hashes of the anchor and of all bytes; at: place among all bytes.
    """
    data = np.frombuffer(b"".join(pieces["bytes"]), dtype=np.uint8)
    size = pieces["bytes"].map(len).to_numpy()
    first = np.cumsum(size) - size
    hashes = _Hashes(data, 0)
    grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first
    width, span = LENGTH - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & _PLACE).astype(np.int64)
    piece = np.repeat(np.arange(len(size)), size - LENGTH + 1)
    place = np.arange(len(piece)) + piece * (LENGTH - 1)  # each piece's last bytes start no string
    cut = np.flatnonzero(np.concatenate(([True], (np.diff(anchor[place]) != 0) | (np.diff(piece) != 0))))
    at, owner = place[cut], piece[cut]
    strings = np.diff(cut, append=len(place))
    return pd.DataFrame({
        "id": pieces["id"].to_numpy()[owner],
        "doc": pieces["doc"].to_numpy()[owner],
        "start": pieces["offset"].to_numpy()[owner] + at - first[owner],
        "strings": strings,
        "lead": anchor[at] - at,
        "anchor": grams[anchor[at]].view(np.int64),
        "content": _Hashes(data, 1).of(at, strings + LENGTH - 1).view(np.int64),
        "at": at,
    }), data


def _marks(rows: pd.DataFrame) -> pd.DataFrame:
    """The bytes that the strings of `rows` cover, as few spans (id, doc, start, end)."""
    rows = rows.sort_values(["id", "doc", "start"])
    end = (rows["start"] + rows["strings"] + LENGTH - 1).to_numpy()
    key, doc, start = (rows[c].to_numpy() for c in ("id", "doc", "start"))
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))[: len(rows)]
    cut = np.flatnonzero(new)
    return pd.DataFrame({"id": key[cut], "doc": doc[cut], "start": start[cut], "end": end[np.append(cut[1:], len(rows)) - 1] if len(cut) else start[cut]})


def _firsts(rows: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Of rows with equal `keys` the first in the corpus, and those that come after it."""
    rows = rows.sort_values([*keys, "id", "doc", "start"], ignore_index=True)
    first = ~rows.duplicated(keys).to_numpy()
    lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(rows) else np.empty(0, np.int64)
    # A row that is repeated as a whole is no earlier than itself.
    itself = np.logical_and.reduce([rows[c].to_numpy()[lead] == rows[c].to_numpy() for c in ("id", "doc", "start")])
    return rows[first], rows[~itself]


def sorted_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, turn: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes `at` in each `group`, and which agree with the one before on `LENGTH` bytes.

    Suffixes that agree so far stand by `turn`, which must be distinct. `group` is ascending.
    """
    hashes = _Hashes(data, seed + 2)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    size = np.diff(first, append=len(group))
    first, size = np.repeat(first, size), np.repeat(size, size)
    order = np.arange(len(at))

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = hashes.common(at[a], at[b])
        step = np.minimum(n, LENGTH - 1)
        return np.where(n == LENGTH, turn[a] < turn[b], data[at[a] + step] < data[at[b] + step])

    run = 1
    while (open_ := np.flatnonzero(size > run)).size:
        base, place = first[open_], open_ - first[open_]
        pair = place - place % (2 * run)
        other = np.where(place % (2 * run) < run, pair + run, pair)
        low, high = other.copy(), np.maximum(np.minimum(other + run, size[open_]), other)
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            earlier = before(order[base[searching] + middle], order[open_[searching]])
            low[searching[earlier]] = middle[earlier] + 1
            high[searching[~earlier]] = middle[~earlier]
            searching = searching[low[searching] < high[searching]]
        moved = order[open_]
        order[base + pair + place % run + low - other] = moved
        run *= 2
    agree = np.zeros(len(at), dtype=bool)
    beside = np.flatnonzero(group[1:] == group[:-1]) + 1
    agree[beside] = hashes.same(at[order[beside]], at[order[beside - 1]], np.int64(LENGTH))
    return order, agree


def _verified(data: np.ndarray, at: np.ndarray, agree: np.ndarray) -> bool:
    pairs = np.flatnonzero(agree)
    reach = np.arange(LENGTH)
    return all((data[at[p][:, None] + reach] == data[at[p - 1][:, None] + reach]).all() for p in np.array_split(pairs, len(pairs) // 20_000 + 1))


def _repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """The strings of the stretches `rows` that also start earlier in another one around the same anchor."""
    data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
    size = rows["bytes"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), rows["strings"])
    step = np.arange(len(owner)) - np.repeat(np.cumsum(rows["strings"]) - rows["strings"], rows["strings"]).to_numpy()
    # Only strings with their anchor at the same place can be equal.
    _, anchor = np.unique(rows[["anchor", "salt"]].to_numpy(), axis=0, return_inverse=True)
    group = anchor.ravel()[owner] * LENGTH + rows["lead"].to_numpy()[owner] - step + LENGTH
    found = pd.DataFrame({c: rows[c].to_numpy()[owner] for c in ("id", "doc", "start")})
    found["start"] += step
    found = found.assign(group=group, at=(np.cumsum(size) - size)[owner] + step, strings=1)
    found = found[found.duplicated("group", keep=False)].sort_values(["group", "id", "doc", "start"], ignore_index=True)
    if not len(found):
        return found
    at, seed = found["at"].to_numpy(), 0
    while True:
        order, agree = sorted_suffixes(data, at, found["group"].to_numpy(), np.arange(len(found)), seed)
        if _verified(data, at[order], agree):
            break
        seed += 1  # two different strings had one hash: sort again with other hashes
    found = found.iloc[order].assign(anchor=np.cumsum(~agree))
    return _firsts(found, ["anchor"])[1]


def _whole_groups(batches: Iterator[pd.DataFrame], enough: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor and salt, some `enough` bytes at a time, never cutting a group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["bytes"].map(len, na_action="ignore").sum()) + 40 * len(batch)
        if size > enough:
            rows = pd.concat(held, ignore_index=True)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["salt"] == rows["salt"].iloc[-1])
            if not last.all():
                yield rows[~last]
                held, size = [rows[last]], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _bit_map(rows: DataFrame, key: str, size: int = MAP_BITS) -> np.ndarray:
    """A map of `size` bits with those of the hashes `key` set."""
    bit = F.pmod(key, F.lit(size)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(size // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        out[(row["part"] - 1) * 4096 :][: len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def _in_map(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = anchors & (8 * len(bits) - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def repeated_spans(texts: DataFrame, block: int = BLOCK, chunk: int = CHUNK, enough: int = SORTED) -> DataFrame:
    """(id, doc, start, end): spans, which may overlap, that cover all bytes to remove from `texts` (id, doc, text).

    `block` (at most `BLOCK`), `chunk` and `enough` bound what a task holds at once; the result doesn't
    depend on them.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces in _pieces(batches, block):
            rows, _ = _stretches(pieces)
            yield rows.groupby("anchor")["content"].agg(["min", "max", "size"]).reset_index()

    counted = texts.mapInPandas(anchors, "anchor long, min long, max long, size long")
    grouped = counted.groupBy("anchor").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("blocks"), (F.min("min") != F.max("max")).alias("differ"))
    repeated = stored(grouped.filter("size > 1"), "anchors")
    # Stretches around an anchor that are equal within a block go on as one; those that differ all do.
    hot = repeated.filter(F.when(F.col("differ"), F.col("size")).otherwise(F.col("blocks")) > chunk)
    salts = -(-(hot.agg(F.max("size")).first()[0] or 0) // chunk)
    maps = [_bit_map(repeated, "anchor"), _bit_map(repeated.filter("differ"), "anchor"), _bit_map(hot, "anchor", HOT_BITS)]
    shared = texts.sparkSession.sparkContext.broadcast(maps)
    columns = ["id", "doc", "start", "strings", "lead", "anchor", "content", "salt", "bytes"]

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, differ, hot_ones = shared.value
        for pieces in _pieces(batches, block):
            rows, data = _stretches(pieces)
            rows, later = _firsts(rows[_in_map(known, rows["anchor"].to_numpy())], ["anchor", "content"])
            anchors, held = rows["anchor"].to_numpy(), data.tobytes()
            deal = (mix((rows["doc"].to_numpy() + rows["start"].to_numpy()).view(np.uint64)) % np.uint64(max(salts, 1))).astype(np.int64)
            moved = _in_map(differ, anchors)
            ends = rows["at"] + rows["strings"] + LENGTH - 1
            cut = [held[a:b] if m else None for a, b, m in zip(rows["at"], ends, moved, strict=True)]
            yield rows.assign(salt=np.where(_in_map(hot_ones, anchors), deal + 1, 0), bytes=cut)[columns]
            done = _marks(later)
            yield done.assign(strings=done["end"] - done["start"] - LENGTH + 1, lead=0, anchor=done["doc"], content=0, salt=-1, bytes=None)[columns]

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, enough):
            done = [rows[rows["salt"] < 0]]
            rows, later = _firsts(rows[rows["salt"] >= 0], ["anchor", "salt", "content"])
            differing = rows[rows["bytes"].notna() & rows.duplicated(["anchor", "salt"], keep=False)]
            again = _repeated_strings(differing) if len(differing) else later[:0]
            yield _marks(pd.concat([part[["id", "doc", "start", "strings"]] for part in (*done, later, again)])).assign(key=None, key2=None)
            if len(dealt := rows[rows["salt"] > 0]):
                yield from _keys(dealt)

    rows = texts.mapInPandas(candidates, "id long, doc long, start long, strings long, lead long, anchor long, content long, salt long, bytes binary")
    grouped_rows = rows.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
    found = stored(grouped_rows.mapInPandas(decided, f"{MARK}, key long, key2 long"), "repeats")
    # One row for each task that met the string, so few of any one string.
    place = F.struct("id", "doc", "start")
    first = F.min(place).over(Window.partitionBy("key", "key2"))
    later = found.filter("key is not null").withColumn("first", first).filter(place > F.col("first"))
    return found.filter("key is null").unionByName(later.drop("first")).select("id", "doc", "start", "end")


def _keys(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The strings of stretches dealt to several tasks with two hashes each; equal stretches have one pair for all."""
    whole = rows[rows["bytes"].isna()]
    yield pd.DataFrame({"id": whole["id"], "doc": whole["doc"], "start": whole["start"], "end": whole["start"] + whole["strings"] + LENGTH - 1, "key": whole["anchor"], "key2": whole["content"]})
    rows = rows[rows["bytes"].notna()]
    for at in range(0, len(rows), 5000):
        part = rows.iloc[at : at + 5000]
        data = np.frombuffer(b"".join(part["bytes"]), dtype=np.uint8)
        size = part["bytes"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(part)), part["strings"])
        step = np.arange(len(owner)) - np.repeat(np.cumsum(part["strings"]) - part["strings"], part["strings"]).to_numpy()
        place = (np.cumsum(size) - size)[owner] + step
        start = part["start"].to_numpy()[owner] + step
        keys = [_Hashes(data, seed).of(place, LENGTH).view(np.int64) for seed in (0, 1)]
        yield pd.DataFrame({"id": part["id"].to_numpy()[owner], "doc": part["doc"].to_numpy()[owner], "start": start, "end": start + LENGTH, "key": keys[0], "key2": keys[1]})


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the `spans` (start, end), and their number once those that touch are joined."""
    kept, at, runs = [], 0, 0
    for start, end in spans[np.lexsort((spans[:, 1], spans[:, 0]))].tolist():
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **bounds: int) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): the bytes of each text that do not repeat earlier ones.

    Null texts count as empty; texts of fewer than `LENGTH` bytes stay as they are. A null id comes
    before all others. Different texts with one id follow each other in a fixed order; rows that repeat
    an id and its text count as one document and share its fate. An empty table stays empty. Other
    columns are not read. `bounds` go to `repeated_spans`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("doc"), text.cast("binary").alias("text"))
    spans = repeated_spans(rows.select("id", "doc", "text"), **bounds).groupBy("id", "doc").agg(F.collect_list(F.array("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [(None, None) if t is None else without_spans(t, np.stack(s)) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(found, columns=["kept", "n_spans"])

    # Only texts that may have a span move to meet it.
    spans = stored(spans, "spans")
    some = docs.sparkSession.sparkContext.broadcast(_bit_map(spans, "doc"))

    @F.pandas_udf("boolean")
    def marked(doc: pd.Series) -> pd.Series:
        return pd.Series(_in_map(some.value, doc.to_numpy()))

    rows = rows.withColumn("marked", marked("doc"))
    joined = rows.filter("marked").join(spans, ["id", "doc"], "left").unionByName(rows.filter("not marked"), allowMissingColumns=True)
    left = joined.withColumn("left", cut(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    size, kept = F.octet_length("text").cast("long"), F.coalesce("left.kept", "text")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length(kept)).alias("n_removed"), F.coalesce("left.n_spans", F.lit(0)).cast("long").alias("n_spans"), kept.alias("kept"))


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = remove_repeats(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
