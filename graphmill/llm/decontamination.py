"""Find benchmark items in documents, also with other numbers, names or units in them.

Texts become templates first: numbers, names (words with a capital) and units behind a number are replaced by a placeholder of
their type, and other words count without case and punctuation. A value of several parts, such as 1,500 or New York, takes one
placeholder. Whether a word with a capital that begins a sentence is a name can't be told from the word, so there are
three templates: none of them is, those are that have a capital inside a sentence of the text too, and all are.
Characters of scripts without spaces count as words.

Windows of eight template words are then matched by hash. Matches that lie at one distance from each other are one
copy of the item, and a copy only counts if its slots are filled consistently: wherever the item repeats a value, the
document repeats its own.

A document leaks an item if its copies cover at least half of the item's windows in one template. Items of five to seven
words have one window, the whole item. Windows with fewer than five plain words (all of them, in a short item) say too
little to prove a leak with other values. Items that have no window for this reason, or because they are shorter, are
found as exact copies of all their words; those of under five words only where they stand as a sentence or line of their
own, since running text holds such words by chance. Null and empty texts have no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.llm.fixed_arrays import combine
from graphmill.llm.word_hashes import Words, hash_windows, hash_words, mix, text_buffers, text_pieces

WINDOW = 8
SHORTEST = 5
PLAIN_WORDS = 5
COVERED = 0.5
# Bits of the filter that spares the join most windows. Its size doesn't depend on the benchmark.
FILTER_BITS = 23

# Units of measure and currency, as written in English, German, French and Spanish texts.
UNITS = """
mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kb mb gb tb w kw kwh v hz khz mhz ghz pa bar
meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches yard yards
gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces liter liters litre litres gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
percent degree degrees celsius fahrenheit kelvin dollar dollars euro euros cent cents usd eur gbp
sekunde sekunden stunde stunden tag tage woche wochen monat monate jahr jahre prozent kilometern metern
seconde secondes heure heures jour jours semaine semaines mois an ans pourcent
segundo segundos minuto minutos hora horas semana semanas mes meses porcentaje
metro metros kilogramo kilogramos gramo gramos litro litros
""".split()

# Which words that begin a sentence are names: none, those with a capital inside a sentence too, or all with a capital.
TEMPLATES = (0, 1, 2)
# Exact copies: of a short item as a sentence of its own, and of others anywhere.
SENTENCE, ANYWHERE = 3, 4

_CAPITALS = np.array([chr(i).isupper() for i in range(1 << 16)])
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_SCHEMA = "id long, way int, position long, size int, window long, slots array<long>"


def _spaced(column: pa.Array) -> pa.Array:
    """The texts with spaces around each character of scripts that have none between words."""
    offsets, data = text_buffers(column)
    data = data[int(offsets[0]) : int(offsets[-1])]
    if not ((data >= 0xE3) | (data == 0xE0) | (data == 0xE1)).any():  # the first bytes of these characters
        return column
    column = pc.replace_substring_regex(column, r"[。｡！？]", ". ")
    return pc.replace_substring_regex(pc.replace_substring_regex(column, r"[、，；：（）「」『』《》・\x{3000}]", " "), _UNSPACED, r" \1 ")


def _openings(words: Words) -> np.ndarray:
    """Which words begin a text or sentence."""
    closes = np.isin(words.data, np.frombuffer(b".!?\n:", dtype=np.uint8))
    closed = np.concatenate([[0], np.cumsum(closes)])
    opens = np.ones(len(words.start), dtype=bool)
    opens[1:] = closed[words.start[1:]] > closed[words.end[:-1]]
    opens[words.first[:-1][words.first[:-1] < len(opens)]] = True
    return opens


def _first_characters(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first character of each word as its code point; 0 for those beyond the first 65,536."""
    a, b, c = (data[np.minimum(start + i, max(len(data) - 1, 0))].astype(np.int64) for i in range(3))
    two, three = (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63
    return np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, two, three], 0)


def _templates(words: Words, opens: np.ndarray) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """For each template its words with placeholders for hashes, the values they had, and which words are placeholders."""
    data, start, end = words.data, words.start, words.end
    first = data[start]
    number = (first >= ord("0")) & (first <= ord("9"))
    capital = _CAPITALS[_first_characters(data, start)]
    owner = words.text_of_word()
    unit = np.isin(words.hashes, hash_words(pa.array(UNITS)).hashes)
    # `in`, `an` and `mes` are units only behind a number.
    unit[:1] = False
    unit[1:] &= number[:-1] & (owner[1:] == owner[:-1])
    in_text = mix(words.hashes + owner.astype(np.uint64))
    again = capital & opens
    again[again] = np.isin(in_text[again], in_text[capital & ~opens])
    beside = np.zeros(len(start), dtype=bool)  # words with one sign or space between them and the word before
    beside[1:] = (start[1:] == end[:-1] + 1) & (owner[1:] == owner[:-1])
    for names in (capital & ~opens, capital & ~opens | again, capital):
        kinds = np.select([number, unit, names], [1, 2, 3], 0)
        more = np.zeros(len(start), dtype=bool)  # further parts of a value
        more[1:] = beside[1:] & (kinds[1:] == kinds[:-1]) & ((kinds[1:] == 1) | (kinds[1:] == 3) & ~opens[1:])
        keep = np.flatnonzero(~more)
        part = np.arange(len(start)) - np.repeat(keep, np.diff(keep, append=len(start)))
        values = np.where(more, mix(words.hashes + part.astype(np.uint64)), words.hashes)
        values = np.add.reduceat(values, keep) if len(keep) else values
        kinds = kinds[keep]
        hashes = np.where(kinds > 0, kinds.astype(np.uint64), words.hashes[keep])
        yield Words(data, start[keep], end[keep], hashes, np.searchsorted(keep, words.first)), values, kinds > 0


def template_windows(rows: DataFrame, key: str, text: str, sizes: dict[int, list[int]] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """Windows of texts: id, way of matching, position, size, hash, and the values in their slots (0: a plain word).

    Without `known` the rows are benchmark items, and every way gives its windows. With it, a filter from
    `window_filter`, only windows that may occur in the benchmark are returned, in the given sizes of each way.
    """
    shared = None if known is None else rows.sparkSession.sparkContext.broadcast(known)

    def listed(window: np.ndarray, at: np.ndarray) -> np.ndarray:
        if shared is None:
            return at
        place = window[at] >> np.uint64(64 - FILTER_BITS)
        return at[(shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]

    def rows_of(ids: np.ndarray, words: Words, way: int, size: int, window: np.ndarray, at: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
        owner = words.text_of_word()[at]
        ends = pa.array(np.arange(len(at) + 1) * slots.shape[1], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[owner], pa.int64()), pa.array(np.full(len(at), way), pa.int32()), pa.array(at - words.first[owner], pa.int64()),
             pa.array(np.full(len(at), size), pa.int32()), pa.array(window[at].view(np.int64)),
             pa.ListArray.from_arrays(ends, pa.array(slots.ravel(), pa.int64()))],
            names=["id", "way", "position", "size", "window", "slots"],
        )

    def templates(ids: np.ndarray, words: Words, opens: np.ndarray) -> Iterator[pa.RecordBatch]:
        for way, (template, values, slot) in zip(TEMPLATES, _templates(words, opens)):
            plain = np.concatenate([[0], np.cumsum(~slot)])
            for size in range(SHORTEST, WINDOW + 1):
                window, whole = hash_windows(template, size)
                at = np.flatnonzero(whole)
                if shared is None and size < WINDOW:
                    at = at[np.diff(template.first)[template.text_of_word()[at]] == size]
                at = listed(window, at)
                at = at[plain[at + size] - plain[at] >= min(PLAIN_WORDS, size)]
                inside = at[:, None] + np.arange(size)
                slots = np.where(slot[inside], values[inside], np.uint64(0)).view(np.int64)
                yield rows_of(ids, template, way, size, window, at, slots)

    def copies(ids: np.ndarray, words: Words, opens: np.ndarray) -> Iterator[pa.RecordBatch]:
        count = np.diff(words.first)
        if shared is None:  # two windows that meet or overlap are the whole item
            wanted = {SENTENCE: set(count[(count > 0) & (count < SHORTEST)].tolist())}
            wanted[ANYWHERE] = {1 << (n.bit_length() - 1) for n in set(count[count >= SHORTEST].tolist())}
        else:
            wanted = sizes
        closes = np.append(opens, True)  # whether a sentence ends before this word
        for way in (SENTENCE, ANYWHERE):
            for size in sorted(wanted.get(way, [])):
                window, whole = hash_windows(words, size)
                at = np.flatnonzero(whole)
                if shared is None:
                    owner = words.text_of_word()[at]
                    n, place = count[owner], at - words.first[owner]
                    fits = n == size if way == SENTENCE else (n >= max(size, SHORTEST)) & (n < 2 * size)
                    at = at[fits & ((place == 0) | (place == n - size))]
                elif way == SENTENCE:
                    at = at[opens[at] & closes[at + size]]
                at = listed(window, at)
                yield rows_of(ids, words, way, size, window, at, np.zeros((len(at), 0), dtype=np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in text_pieces(batch.column(1)):
                words = hash_words(_spaced(batch.column(1).slice(a, b - a)), lower=True, signs=False)
                opens = _openings(words)
                yield from templates(ids[a:b], words, opens)
                yield from copies(ids[a:b], words, opens)

    return rows.select(F.col(key).cast("long"), text).filter(F.col(key).isNotNull()).mapInArrow(run, _SCHEMA)


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for every value that the first bits of a window's hash take."""

    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        return np.packbits(bits, bitorder="little")

    return combine(windows.select("window"), mark, np.bitwise_or, 1 << (FILTER_BITS - 3), np.uint8)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row per document and item it leaks: ids, the share of the item's windows found, and whether all slot values
    are the item's own (`exact`) or some were changed."""
    windows = template_windows(benchmark, item_key, text)
    is_copy = F.col("way").isin(SENTENCE, ANYWHERE)
    templates = windows.filter(~is_copy)
    copied = windows.filter(is_copy).join(templates.select("id").distinct(), "id", "left_anti")
    items = templates.unionByName(copied)
    totals = items.groupBy(F.col("id").alias("item_id"), "way").agg(F.countDistinct("position").alias("windows"))
    sizes: dict[int, list[int]] = {}
    for way, size in copied.select("way", "size").distinct().collect():  # few, since long items only have powers of two
        sizes.setdefault(way, []).append(size)
    found = template_windows(docs, doc_key, text, sizes, window_filter(items))
    known = items.select(F.col("id").alias("item_id"), "way", "size", "window", F.col("position").alias("at"), F.col("slots").alias("own"))
    pairs = found.join(known, ["window", "way", "size"]).select(
        F.col("id").alias("doc_id"), "item_id", "way", "at", (F.col("position") - F.col("at")).alias("shift"),
        F.arrays_zip("own", "slots").alias("slots"),
    )
    copies = pairs.groupBy("doc_id", "item_id", "way", "shift").agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    consistent = F.size(F.array_distinct("slots.own")) == F.size("slots")
    unchanged = F.forall("slots", lambda s: s["own"] == s["slots"])
    # Templates may be found in pieces, exact copies only as a whole.
    piece = F.when(is_copy, F.col("shift")).alias("piece")
    covered = copies.filter(consistent).groupBy("doc_id", "item_id", "way", piece).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"), F.bool_and(unchanged).alias("exact")
    )
    share = F.col("found") / F.col("windows")
    leaks = covered.join(totals, ["item_id", "way"]).filter(share >= F.when(is_copy, 1.0).otherwise(COVERED))
    return leaks.groupBy("doc_id", "item_id").agg(F.max(share).alias("covered"), F.bool_and("exact").alias("exact"))
