"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into placeholders. Capitals
tell names. They are lost in a copy in another letter case, so each text is also
read with its names as plain words; and a word that opens a sentence has one in
any case, so each text is read a third time with these words as names too. Runs of five template words are hashed
and joined between documents and benchmark, reading by reading. Where
a document holds most of an item in the item's order, the values in its
placeholders must stand for the item's values one to one; otherwise the texts
only share a common form of words. Items too short for such runs, or made of
numbers, are looked up as they stand among whole sentences and lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import SLICE_BYTES, slices, text_bytes, written
from omspark.llm.hashing import IS_SPACE, WordHasher, run_hashes

#: Words that count as units when they follow a number.
UNITS = (
    "percent", "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "ft", "yard", "yards", "mile", "miles",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres", "mg", "g", "kg",
    "gram", "grams", "kilogram", "kilograms", "pound", "pounds", "lb", "lbs", "ounce", "ounces", "oz", "ton", "tons",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar",
    "dollars", "euro", "euros", "degree", "degrees", "mph", "watt", "watts", "volt", "volts", "joule", "joules",
)

#: Words in a run; a run needs this many words that are no placeholders.
RUN, LITERAL = 5, 3
#: A run sets one bit for each of these parts of its hash, so that few other runs find all of theirs set.
_FILTER_BITS, _FILTER_PARTS = 24, (40, 16, 0)
#: Classes of item size that the filter tells apart, and how far the parts of a held item may be displaced.
_SIZES, _SHIFTS = 8, 16
#: Bytes of text read at once; all readings of it are held together.
_SLICE = SLICE_BYTES // 3
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*b"0123456789", *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[0x30:0x3A] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32
_IS_STOP, _IS_QUOTE = np.zeros(256, bool), np.zeros(256, bool)
_IS_STOP[[*b".!?:;"]] = True
_IS_QUOTE[[*b"\"|()[]{}<>"]] = True
_IS_CAPITAL = np.zeros(256, bool)
_IS_CAPITAL[0x41:0x5B] = True
#: Ways to read a text: names as plain words, names inside sentences as placeholders, or also words that open one.
_READINGS = 3


@cache
def _letter_cases() -> list[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Letters of two and three bytes: their lead bytes, the bytes before the last two, and for the
    last two the form without case (where it is as long) and whether they make a capital."""
    tables = []
    for low, high, ahead, codes in (
        (0xC3, 0xDF, 0, range(0xC0, 0x800)),
        (0xE1, 0xE1, 1, range(0x1000, 0x2000)),
        (0xEF, 0xEF, 1, range(0xF000, 0x10000)),
    ):
        plain, capital = np.arange(1 << 16, dtype=np.uint16), np.zeros(1 << 16, bool)
        for letter in map(chr, codes):
            own, folded = letter.encode(), letter.casefold().encode()
            at = int.from_bytes(own[ahead:])
            capital[at] = letter.isupper()
            if len(folded) == len(own) and folded[:ahead] == own[:ahead]:
                plain[at] = int.from_bytes(folded[ahead:])
        tables.append((low, high, ahead, plain, capital))
    return tables


def _without_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with letters in one case, and where capitals start; three bytes follow the last character."""
    folded, capital = _FOLD[data], _IS_CAPITAL[data]
    for low, high, ahead, plain, is_capital in _letter_cases():
        lead = np.flatnonzero((data[:-3] >= low) & (data[:-3] <= high))
        at = lead + ahead
        pair = data[at].astype(np.uint16) << 8 | data[at + 1]
        capital[lead] = is_capital[pair]
        folded[at], folded[at + 1] = plain[pair] >> 8, plain[pair] & 0xFF
    return folded, capital


@cache
def _hasher() -> WordHasher:
    return WordHasher(29)


@cache
def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    edges = np.flatnonzero(np.concatenate(([True], data == 0x20, [True])))
    return _hasher().words(data, np.append(0, edges[1:-1]), edges[1:] - 1)


def _word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where words end without a space; three bytes follow the last character.

    Scripts that put no spaces between words have each character as a word.
    """
    word, apart = _IS_WORD[data], np.zeros(len(data) + 1, bool)
    word[-3:] = False
    for lead, size in ((0xC2, 2), (0xE2, 3)):  # signs and typographic punctuation end words
        at = np.flatnonzero(data[:-3] == lead)
        at = at[(lead == 0xC2) | (data[at + 1] == 0x80)]
        for k in range(size):
            word[at + k] = False
    at = np.flatnonzero(data[:-3] >= 0xE0)
    lead, second, third = data[at], data[at + 1], data[at + 2]
    stops = (lead == 0xE3) & (second == 0x80) & ((third < 0x85) | (third > 0x87))
    stops |= (lead == 0xEF) & (second == 0xBC) & ((third <= 0x8F) | ((third >= 0x9A) & (third <= 0xA0)))
    for k in range(3):
        word[at[stops] + k] = False
    alone = (lead >= 0xE3) & (lead <= 0xE9)  # Chinese and Japanese
    alone |= (lead == 0xE0) & (second >= 0xB8)  # Thai, Lao and Tibetan
    alone |= (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))  # Burmese and Khmer
    alone |= (lead == 0xF0) & (second >= 0xA0) & (second <= 0xB3)  # rare Chinese characters
    apart[at[alone]] = True
    apart[at[alone] + 3 + (lead[alone] == 0xF0)] = True
    point = np.flatnonzero((data[:-3] == 0x2E) | (data[:-3] == 0x2C))
    word[point[(point > 0) & _IS_DIGIT[data[point - 1]] & _IS_DIGIT[data[point + 1]]]] = True
    return word, apart[:-1]


class _Templates:
    """The template words of a batch of texts and the hashes of their runs.

    ``row``, ``first``, ``slot``, ``runs`` and ``usable`` hold all texts once for
    each reading, one reading after the other.
    """

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        data = np.append(data, np.zeros(3, np.uint8))
        word, apart = _word_bytes(data)
        folded, capital = _without_case(data)
        before = np.append(False, word[:-1])
        self.starts, self.ends = np.flatnonzero(word & (apart | ~before)), np.flatnonzero(before & (apart | ~word))
        self.data = data
        hashes = _hasher().words(folded, self.starts, self.ends)
        first = np.searchsorted(self.starts, offsets)
        count, texts = len(hashes), batch.num_rows
        row = np.repeat(np.arange(texts), np.diff(first))

        lead = data[self.starts]
        number = _IS_DIGIT[lead]
        second = self.starts + 1 + (lead >= 0xC3) + (lead >= 0xE0) + (lead >= 0xF0)
        capitalised = capital[self.starts] & (second < self.ends) & ~capital[np.minimum(second, len(data) - 1)]
        before = np.append(0, self.ends[:-1])[:count]
        opens = np.isin(data[before], np.frombuffer(b".!?:", np.uint8)) | (data[self.starts - 1] == 0x0A)
        opens[first[:-1][first[:-1] < count]] = True
        unit = np.append(False, number[:-1])[:count] & np.isin(hashes, _unit_hashes())
        value = number | unit
        hashes[unit], hashes[number] = _UNIT, _NUMBER
        self.texts = texts
        self.slot = np.zeros((_READINGS, count), bool)
        self.runs = np.zeros((_READINGS, count), np.uint64)
        self.usable = np.zeros((_READINGS, count), bool)
        whole = row[: max(0, count - RUN + 1)] == row[RUN - 1 :]
        for k, name in enumerate((np.zeros(count, bool), capitalised & ~opens, capitalised)):
            self.slot[k] = value | name
            runs = run_hashes(np.where(name & ~value, _NAME, hashes), RUN)
            self.runs[k, : len(runs)] = runs & ~np.uint64(3) | np.uint64(k)
            # Words that open sentences are mostly plain ones: they do not make a run unusable.
            slots = np.append(0, np.cumsum(self.slot[k] if k < 2 else value))
            self.usable[k, : len(runs)] = whole & (slots[RUN:] - slots[: len(runs)] <= RUN - LITERAL)
        self.slot, self.runs, self.usable = self.slot.ravel(), self.runs.ravel(), self.usable.ravel()
        self.row = np.concatenate([row + k * texts for k in range(_READINGS)])
        self.first = np.append(np.concatenate([first[:-1] + k * count for k in range(_READINGS)]), _READINGS * count)

    def of_items(self) -> np.ndarray:
        """Places of the runs by which texts are known as benchmark items.

        These have enough plain words beside names, and count in every reading. Texts
        without such runs are known by those with enough words, names included.
        """
        usable = self.usable.reshape(_READINGS, -1)
        row = self.row[: usable.shape[1]]
        known = np.bincount(row[usable[1]], minlength=self.texts) > 0
        named = usable[0] & ~known[row]
        return np.flatnonzero(np.concatenate([usable[1] | named, *[usable[1]] * (_READINGS - 1)]))

    def values(self, run: int) -> list[str | None]:
        """The words of a run that placeholders replace, in lower case; None for other words."""
        count = len(self.starts)
        return [
            bytes(self.data[self.starts[k % count] : self.ends[k % count]]).decode(errors="replace").lower()
            if self.slot[k]
            else None
            for k in range(run, run + RUN)
        ]


class _Plain:
    """Texts without case and needless spaces, and where sentences, lines and quotations begin and end in them."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        data = np.append(data, np.zeros(3, np.uint8))
        word, _ = _word_bytes(data)
        folded, _ = _without_case(data)
        solid = np.flatnonzero(~IS_SPACE[data[:-3]])
        spaced = np.append(np.diff(solid) > 1, True)[: len(solid)]
        stop = _IS_QUOTE[data[solid]] | (data[solid] >= 0x80) & ~word[solid] | _IS_STOP[data[solid]] & spaced
        lines = np.append(0, np.cumsum(data == 0x0A))[solid]
        breaks = np.append(np.append(True, np.diff(lines) > 0)[: len(solid)], True)
        after, until = breaks.copy(), breaks
        after[1:] |= stop
        until[1:] |= stop
        until[:-1] |= stop
        # A space between two words stays, so that 1 23 and 12 3 differ.
        kept = np.append(spaced[:-1] & word[solid[:-1]] & word[solid[1:]], False)[: len(solid)]
        place = np.arange(len(solid) + 1) + np.append(0, np.cumsum(kept))
        text = np.full(place[-1], 0x20, np.uint8)
        text[place[:-1]] = folded[solid]
        self.text = text.tobytes()
        self.first = place[np.searchsorted(solid, offsets)]
        self.begins = place[:-1][after[:-1]]
        self.ends = np.zeros(len(text) + 1, bool)
        self.ends[place[until] - np.append(kept, False)[np.flatnonzero(until) - 1]] = True

    def of(self, row: int) -> bytes:
        return self.text[self.first[row] : self.first[row + 1]].rstrip(b" ")


def _whole_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items as they are looked up among sentences and lines."""
    for batch in slices(batches, size=_SLICE):
        plain = _Plain(batch)
        texts = pa.array([plain.of(k) for k in range(batch.num_rows)], pa.binary())
        yield pa.record_batch([batch.column(0), texts], ["item_id", "whole"])


def _bit_arrays(rows: DataFrame, count: int) -> np.ndarray:
    """A bit array for each ``size`` below ``count``, in which each ``bit`` of its rows is set (2 MB each)."""
    number = F.col("bit") + 1
    blocks = (
        rows.groupBy("size", F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
        .collect()
    )
    arrays = np.zeros((count, (1 << _FILTER_BITS) >> 3), np.uint8)
    for r in blocks:
        part = np.frombuffer(r["bits"], np.uint8)
        arrays[r["size"], (r["bucket"] - 1) * 4096 :][: len(part)] = part
    return arrays


class _ShortItems:
    """Which texts may be items too short for runs: the lengths of these, and a bit for the checksum of each."""

    def __init__(self, short: DataFrame):
        self.sizes = sorted(r["size"] for r in short.select(F.length("whole").alias("size")).distinct().collect())
        bit = F.crc32("whole").bitwiseAND((1 << _FILTER_BITS) - 1)
        self.bits = _bit_arrays(short.select(F.lit(0).alias("size"), bit.alias("bit")), 1)[0].tobytes()

    def may_hold(self, text: bytes) -> bool:
        bit = crc32(text) & ((1 << _FILTER_BITS) - 1)
        return bool(self.bits[bit >> 3] >> (bit & 7) & 1)


def _standing_alone(known):
    """Whole sentences, lines or quotations of documents that may be short items."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = known.value
        for batch in slices(batches, size=_SLICE):
            plain, found = _Plain(batch), set()
            row = np.searchsorted(plain.first, plain.begins, "right") - 1
            last = plain.first[row + 1]
            for size in short.sizes:
                fits = np.flatnonzero(plain.begins + size <= last)
                fits = fits[plain.ends[plain.begins[fits] + size]]
                for begin, k in zip(plain.begins[fits].tolist(), row[fits].tolist()):
                    if short.may_hold(text := plain.text[begin : begin + size]):
                        found.add((k, text))
            rows, held = zip(*sorted(found)) if found else ((), ())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(held, pa.binary())], ["doc_id", "held_text"]
            )

    return run


def _slots_of(texts: _Templates, at: np.ndarray) -> list[list[str | None] | None]:
    """The values in the placeholders of each run; None for runs without any."""
    slots = np.append(0, np.cumsum(texts.slot))
    some = slots[at + RUN] > slots[at]
    return [texts.values(k) if s else None for k, s in zip(at.tolist(), some.tolist())]


def _item_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of benchmark items, in each reading."""
    for batch in slices(batches, size=_SLICE):
        texts = _Templates(batch)
        at = texts.of_items()
        row = texts.row[at]
        columns = [batch.column(0).take(pa.array(row % texts.texts)), texts.runs[at].view(np.int64), at - texts.first[row]]
        yield pa.record_batch([*columns, pa.array(_slots_of(texts, at), pa.list_(pa.string()))], ["id", "run", "place", "slots"])


class _BenchmarkRuns:
    """Which runs the benchmark holds, by the size of their items: bit arrays of fixed size (16 MB in all).

    An item counts as held only where enough of its runs stand close together
    in a document, so ``near_enough`` leaves out runs that stand alone.
    """

    def __init__(self, items: DataFrame, sizes: DataFrame, share: float):
        half_octave = F.floor(2 * F.log2(F.col("words") / 8))
        sized = sizes.withColumn("size", F.greatest(F.lit(0), F.least(F.lit(_SIZES - 1), half_octave)).cast("int"))
        least = F.min(F.ceil(F.col("words") * share - 1e-6))
        self.limits = [
            (r["size"], r["least"], r["span"] + _SHIFTS - 1)
            for r in sized.groupBy("size").agg(least.alias("least"), F.max("span").alias("span")).collect()
        ]
        parts = [F.shiftrightunsigned("run", k).bitwiseAND((1 << _FILTER_BITS) - 1) for k in _FILTER_PARTS]
        sized_runs = items.join(sized, items["id"] == sized["item"])
        self.bits = _bit_arrays(sized_runs.select("size", F.explode(F.array(*parts)).alias("bit")), _SIZES)

    def near_enough(self, texts: _Templates) -> np.ndarray:
        """Places of runs that may belong to an item of which the text may hold enough words."""
        usable = np.flatnonzero(texts.usable)
        kept = np.zeros(len(usable), bool)
        for size, least, span in self.limits:
            mine = np.arange(len(usable))
            for k in _FILTER_PARTS:
                bit = (texts.runs[usable[mine]] >> np.uint64(k)).astype(np.int64) & ((1 << _FILTER_BITS) - 1)
                mine = mine[(self.bits[size][bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)]
            at = usable[mine]
            edge = np.zeros(len(texts.row) + 1, np.int64)
            edge[at] += 1
            edge[at + RUN] -= 1
            covered = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
            begins, ends = texts.first[texts.row[at]], texts.first[texts.row[at] + 1]
            full = at[covered[np.minimum(at + span, ends)] - covered[at] >= least]
            if len(full):
                last = np.searchsorted(full, at, "right") - 1
                start = full[last]
                kept[mine[(last >= 0) & (start >= begins) & (at - start < span)]] = True
        return usable[kept]


_PASSAGE = ["of", "from", "reading", "runs", "slots", "docs"]


def _passages(known):
    """Passages whose runs may all be a benchmark's, each once per batch with the documents that hold it."""
    member = pa.struct([("doc_id", pa.int64()), ("place", pa.int64())])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.string())), pa.list_(member)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            texts = _Templates(batch)
            at = known.value.near_enough(texts)
            if not len(at):
                continue
            ids, row = batch.column(0).to_numpy(), texts.row[at]
            starts = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(row) > 0))))
            values = _slots_of(texts, at)
            found: dict[tuple, tuple] = {}
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(at)]):
                runs, slots = texts.runs[at[a:b]].view(np.int64), values[a:b]
                held = {"doc_id": int(ids[row[a] % texts.texts]), "place": int(at[a] - texts.first[row[a]])}
                found.setdefault((runs.tobytes(), repr(slots)), (runs, slots, []))[2].append(held)
            rows = [
                (docs[0]["doc_id"], docs[0]["place"], int(runs[0]) & 3, runs, slots, docs)
                for runs, slots, docs in found.values()
            ]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], _PASSAGE)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark item's words, placeholders compared by kind.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored, and so are rows with a null in
    these. Items under five words, or made of placeholders, match only where they
    stand unchanged as whole sentences, lines or quotations. A word of a document counts once, also where an item repeats itself.
    Returns a row per document and item: ``doc_id``, ``item_id``, ``held`` (the
    share) and ``altered`` (numbers, names or units differ from the item's).
    Repeated rows give the result of one.
    """
    ready = lambda df, key: (
        df.select(F.col(key).cast("long").alias("id"), F.concat("text", F.lit("\n")).alias("text"))
        .where("id IS NOT NULL AND text IS NOT NULL")
    )
    items = written(
        ready(benchmark, "item_id").distinct().mapInArrow(_item_runs, "id long, run long, place long, slots array<string>"),
        "benchmark_runs",
    )
    covers = lambda places: F.size(
        F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + (RUN - 1)))))
    )
    sizes = items.groupBy(F.col("id").alias("item")).agg(
        covers(F.collect_set("place")).alias("words"), (F.max("place") - F.min("place") + RUN).alias("span")
    )
    known = docs.sparkSession.sparkContext.broadcast(_BenchmarkRuns(items, sizes, share))
    passages = written(
        ready(docs, "doc_id").mapInArrow(
            _passages(known),
            "of long, from long, reading long, runs array<long>, slots array<array<string>>, docs array<struct<doc_id: long, place: long>>",
        ),
        "benchmark_passages",
    )
    passage = ["of", "from", "reading"]
    runs = passages.select(*passage, F.posexplode(F.arrays_zip("runs", "slots")).alias("ahead", "held")).select(
        *passage, "ahead", F.col("held.runs").alias("same"), F.col("held.slots").alias("slots")
    )
    given = items.select(F.col("id").alias("item_id"), "run", F.col("place").alias("at"), F.col("slots").alias("given"))
    pairs = F.filter(F.arrays_zip("given", "slots"), lambda p: p["given"].isNotNull())
    none = F.expr("cast(array() as array<struct<given: string, slots: string>>)")
    matched = (
        runs.join(given, runs["same"] == given["run"])
        .groupBy(*[F.col(c).alias(c + "_") for c in passage], "item_id", (F.col("ahead") - F.col("at")).alias("ahead"))
        .agg(F.collect_set("at").alias("places"), F.flatten(F.collect_set(F.coalesce(pairs, none))).alias("values"))
    )
    held_by = passages.select(*passage, F.explode("docs").alias("doc"))
    aligned = (
        held_by.join(matched, [held_by[c] == matched[c + "_"] for c in passage])
        .groupBy("doc.doc_id", "item_id", "reading", (F.col("doc.place") + F.col("ahead")).alias("shift"))
        .agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.array_distinct(F.flatten(F.collect_list("values"))).alias("values"),
        )
        .where(F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["given"]))))
    )
    near = F.array(
        F.floor(F.col("shift") / _SHIFTS) * 2, F.floor((F.col("shift") + _SHIFTS // 2) / _SHIFTS) * 2 + 1
    )
    in_document = F.transform("places", lambda p: p + F.col("shift"))
    held = (
        aligned.withColumn("band", F.explode(near))
        .groupBy("doc_id", "item_id", "band", "reading")
        .agg(
            F.least(
                covers(F.flatten(F.collect_list("places"))), covers(F.flatten(F.collect_list(in_document)))
            ).alias("covered"),
            F.max(F.exists("values", lambda v: v["given"] != v["slots"])).alias("altered"),
        )
        .groupBy("doc_id", "item_id", "band")  # the reading that finds most tells whether values differ
        .agg(F.max(F.struct("covered", (~F.col("altered")).alias("same"))).alias("best"))
        .select("doc_id", "item_id", "best.covered", (~F.col("best.same")).alias("altered"))
    )
    matches = (
        held.join(sizes, held["item_id"] == sizes["item"])
        .withColumn("held", F.col("covered") / F.col("words"))
        .where(F.col("held") >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("held").alias("held"), F.min("altered").alias("altered"))
    )
    short = written(
        ready(benchmark, "item_id")
        .join(items.select("id").distinct(), "id", "left_anti")
        .distinct()
        .mapInArrow(_whole_texts, "item_id long, whole binary")
        .where(F.length("whole") > 0),
        "short_items",
    )
    lookup = _ShortItems(short)
    if not lookup.sizes:
        return matches
    alone = ready(docs, "doc_id").mapInArrow(
        _standing_alone(docs.sparkSession.sparkContext.broadcast(lookup)), "doc_id long, held_text binary"
    )
    whole = alone.join(short, alone["held_text"] == short["whole"]).select("doc_id", "item_id").distinct()
    return matches.unionByName(whole.select("*", F.lit(1.0).alias("held"), F.lit(False).alias("altered")))
